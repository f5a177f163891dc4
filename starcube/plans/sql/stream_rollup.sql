SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       region, category, month, grouping(region, category, month)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (region, category, month)
HAVING count(*) > 0
