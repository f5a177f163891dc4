WITH judged AS (
    SELECT file_id,
           row_number() OVER (PARTITION BY content ORDER BY received_at, file_id) > 1
           OR coalesce(length(try(decode(content))) < octet_length(content), false) AS retracted
    FROM feed_files
)
SELECT article, shop, day, if(bool_and(retracted), 'deleted', 'updated') AS action,
       (sum(salesunit) FILTER (retracted))::BIGINT AS removed_units,
       (sum(profit) FILTER (retracted))::DOUBLE AS removed_profit,
       (sum(salesunit) FILTER (NOT retracted))::BIGINT AS salesunit,
       (sum(profit) FILTER (NOT retracted))::DOUBLE AS profit
FROM sales JOIN judged USING (file_id)
GROUP BY article, shop, day
HAVING bool_or(retracted)
