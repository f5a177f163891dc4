SELECT land, category, year, grouping(land, category, year)::INTEGER AS grouping_id,
       count(*) AS fact_rows, count(DISTINCT shop) AS shops, count(DISTINCT article) AS articles,
       count(DISTINCT day) AS days, median(profit::DOUBLE) AS median_profit
FROM star
GROUP BY ROLLUP (land, category, year)
HAVING count(*) > 0
