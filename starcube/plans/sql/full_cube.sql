SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       state, family, year, grouping(state, family, year)::INTEGER AS grouping_id
FROM star
GROUP BY CUBE (state, family, year)
HAVING count(*) > 0
