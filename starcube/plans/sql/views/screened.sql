SELECT p.*, s.land, s.region, s.state, a.category, a.family, a.class, a.price,
       month(day)::INTEGER AS month, quarter(day)::INTEGER AS quarter, year(day)::INTEGER AS year,
       CASE WHEN field_count < 5 THEN 'short_row'
            WHEN profit IS NULL THEN 'bad_profit'
            WHEN salesunit IS NULL THEN 'bad_units'
            WHEN salesunit = 0 OR profit = 0 THEN 'zero_measure'
            WHEN s.shop IS NULL THEN 'unknown_shop'
            WHEN a.article IS NULL THEN 'unknown_article'
            WHEN day IS NULL THEN 'bad_date'
            WHEN NOT s.sound OR NOT a.sound THEN 'bad_master' END AS reject_reason
FROM parsed p
LEFT JOIN known_shops s ON s.shop = p.shop
LEFT JOIN known_articles a ON a.article = p.article
