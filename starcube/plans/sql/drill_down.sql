SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       region, category, year, grouping(region, category, year)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (region, category, year)
HAVING count(*) > 0
