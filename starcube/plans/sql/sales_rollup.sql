SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       land, category, year, grouping(land, category, year)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (land, category, year)
HAVING count(*) > 0
