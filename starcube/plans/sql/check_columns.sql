WITH rules AS (
    SELECT 'locationdim' AS table_name, unnest(['land', 'region', 'state', 'shop']) AS column_name
    UNION ALL
    SELECT 'productdim', unnest(['category', 'family', 'class', 'article', 'price'])
), cells AS (
    SELECT unnest(['land', 'region', 'state', 'shop']) AS checked,
           unnest([land, region, state, shop]) AS cell
    FROM known_shops
    UNION ALL
    SELECT unnest(['category', 'family', 'class', 'article', 'price']),
           unnest([category, family, class, article, price::VARCHAR])
    FROM known_articles
)
SELECT table_name, column_name, rule, count(checked) AS rows_checked,
       count(checked) FILTER (if(rule = 'not_null', cell IS NULL, length(cell) > 255)) AS violations
FROM (SELECT *, unnest(['not_null', 'max_length']) AS rule FROM rules)
LEFT JOIN cells ON checked = column_name
WHERE column_name <> 'price' OR rule = 'not_null'
GROUP BY table_name, column_name, rule
