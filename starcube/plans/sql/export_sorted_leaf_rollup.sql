SELECT row_number() OVER (ORDER BY shop NULLS LAST, article NULLS LAST, day NULLS LAST) AS line_no,
       sum(profit)::DOUBLE AS total_profit, sum(salesunit)::BIGINT AS total_units,
       shop, article, day, grouping(shop, article, day)::INTEGER AS grouping_id
FROM star
GROUP BY ROLLUP (shop, article, day)
HAVING count(*) > 0
