SELECT productid, locationid, timeid, count(*) AS copies,
       count(DISTINCT (salesunit, profit)) AS variants,
       sum(salesunit)::BIGINT AS total_units, sum(profit)::DOUBLE AS total_profit
FROM salesfact
GROUP BY ALL
HAVING copies > 1
