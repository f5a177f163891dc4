SELECT state, year, quarter,
       (row_number() OVER (PARTITION BY state, year, quarter ORDER BY amount DESC, article))::INTEGER
           AS place,
       article, amount::DOUBLE AS profit, units
FROM (SELECT state, year, quarter, article, sum(profit) AS amount, sum(salesunit)::BIGINT AS units
      FROM star
      GROUP BY ALL)
QUALIFY place <= 10
