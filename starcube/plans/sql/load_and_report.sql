SELECT sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       region, family, year, grouping(region, family, year)::INTEGER AS grouping_id
FROM (SELECT region, family, year, salesunit, profit FROM star
      UNION ALL
      SELECT region, family, year, salesunit, profit FROM sales)
GROUP BY ROLLUP (region, family, year)
HAVING count(*) > 0
