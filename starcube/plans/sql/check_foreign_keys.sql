WITH orphans (dimension, missing_id, salesunit, profit) AS (
    SELECT 'productdim', productid, salesunit, profit
    FROM salesfact ANTI JOIN productdim USING (productid)
    UNION ALL
    SELECT 'locationdim', locationid, salesunit, profit
    FROM salesfact ANTI JOIN locationdim USING (locationid)
    UNION ALL
    SELECT 'timedim', timeid, salesunit, profit FROM salesfact ANTI JOIN timedim USING (timeid)
)
SELECT dimension, missing_id, count(*) AS fact_rows, sum(salesunit)::BIGINT AS total_units,
       sum(profit)::DOUBLE AS total_profit
FROM orphans
GROUP BY ALL
