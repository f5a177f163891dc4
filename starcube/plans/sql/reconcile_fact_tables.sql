WITH old AS (
    SELECT productid, locationid, timeid, count(*) AS n, sum(salesunit) AS units,
           sum(profit) AS amount, list_sort(list((salesunit, profit))) AS pairs
    FROM legacyfact GROUP BY ALL
), new AS (
    SELECT productid, locationid, timeid, count(*) AS n, sum(salesunit) AS units,
           sum(profit) AS amount, list_sort(list((salesunit, profit))) AS pairs
    FROM salesfact GROUP BY ALL
)
SELECT productid, locationid, timeid,
       CASE WHEN new.n IS NULL THEN 'only_legacy' WHEN old.n IS NULL THEN 'only_stored'
            ELSE 'different' END AS status,
       coalesce(old.n, 0) AS legacy_rows, coalesce(new.n, 0) AS stored_rows,
       (coalesce(old.units, 0) - coalesce(new.units, 0))::BIGINT AS units_difference,
       (coalesce(old.amount, 0) - coalesce(new.amount, 0))::DOUBLE AS profit_difference
FROM old FULL JOIN new USING (productid, locationid, timeid)
WHERE old.pairs IS DISTINCT FROM new.pairs
