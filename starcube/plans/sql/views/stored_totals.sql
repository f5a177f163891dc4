SELECT 'salesfact' AS table_name, count(*) AS row_count,
       coalesce(sum(salesunit), 0)::BIGINT AS total_units,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM salesfact
UNION ALL SELECT 'productdim', count(*), NULL, NULL FROM productdim
UNION ALL SELECT 'locationdim', count(*), NULL, NULL FROM locationdim
UNION ALL SELECT 'timedim', count(*), NULL, NULL FROM timedim
