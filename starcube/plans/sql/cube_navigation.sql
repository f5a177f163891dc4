WITH steps (step, location_level, product_level, time_level) AS (
    VALUES (1, 'land', 'category', 'year'), (2, 'region', 'category', 'year'),
           (3, 'region', 'family', 'year'), (4, 'region', 'family', 'quarter'),
           (5, 'state', 'family', 'quarter'), (6, 'state', 'category', 'quarter'),
           (7, 'state', 'category', 'month'), (8, 'region', 'category', 'month'),
           (9, 'region', 'category', 'day'), (10, 'region', 'category', 'day')
)
SELECT step, location_level, product_level, time_level, location_member, product_member, time_member,
       grouping(location_member, product_member, time_member)::INTEGER AS grouping_id,
       sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units
FROM positioned
JOIN steps USING (location_level, product_level, time_level)
GROUP BY step, location_level, product_level, time_level,
         ROLLUP (location_member, product_member, time_member)
