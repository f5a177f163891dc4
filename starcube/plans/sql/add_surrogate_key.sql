SELECT row_number() OVER (ORDER BY shop) AS locationid, land, region, state, shop FROM known_shops
