SELECT row_id, shop, land, region, state FROM feed_rows LEFT JOIN known_shops USING (shop)
