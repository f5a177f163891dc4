SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       state, category, year, grouping(state, category, year)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (state, category, year)
HAVING count(*) > 0
