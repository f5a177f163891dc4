WITH added AS (
    SELECT article, shop, day, sum(salesunit) AS units, sum(profit) AS profit FROM sales GROUP BY ALL
), stored AS (
    SELECT article, shop, day, sum(salesunit) AS units, sum(profit) AS profit
    FROM star
    WHERE productid IN (SELECT max(productid) FROM productdim GROUP BY article)
      AND locationid IN (SELECT max(locationid) FROM locationdim GROUP BY shop)
      AND timeid IN (SELECT max(timeid) FROM timedim GROUP BY day)
    GROUP BY ALL
)
SELECT article, shop, day, if(s.units IS NULL, 'inserted', 'updated') AS action,
       a.units::BIGINT AS added_units, a.profit::DOUBLE AS added_profit,
       (a.units + coalesce(s.units, 0))::BIGINT AS salesunit,
       (a.profit + coalesce(s.profit, 0))::DOUBLE AS profit
FROM added a
LEFT JOIN stored s USING (article, shop, day)
