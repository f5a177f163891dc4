WITH refreshed AS (
    SELECT 'salesfact', count(DISTINCT (article, shop, day)),
           coalesce(sum(salesunit), 0)::BIGINT, coalesce(sum(profit), 0)::DOUBLE
    FROM sales
    UNION ALL SELECT 'productdim', count(DISTINCT article), NULL, NULL FROM sales
    UNION ALL SELECT 'locationdim', count(DISTINCT shop), NULL, NULL FROM sales
    UNION ALL SELECT 'timedim', count(DISTINCT day), NULL, NULL FROM sales
)
SELECT unnest(['before', 'stopped']) AS stage, * FROM stored_totals
UNION ALL
SELECT unnest(['restarted', 'repeated']), * FROM refreshed
