SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       region, category, quarter, grouping(region, category, quarter)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (region, category, quarter)
HAVING count(*) > 0
