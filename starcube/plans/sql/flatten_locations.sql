SELECT shop, shopid, land, region, state, candidates FROM known_shops
