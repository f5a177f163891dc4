WITH best AS (
    SELECT land, category, year FROM star GROUP BY land, category, year
    ORDER BY sum(profit) DESC, land, category, year LIMIT 1
)
SELECT land, category, year, shop, class, month, grouping(shop, class, month)::INTEGER AS grouping_id,
       sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units
FROM star
JOIN best USING (land, category, year)
GROUP BY land, category, year, ROLLUP (shop, class, month)
