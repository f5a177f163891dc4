WITH marked AS (
    SELECT shop, received_at,
           received_at > lag(received_at) OVER (PARTITION BY shop ORDER BY received_at)
                         + INTERVAL 72 HOUR AS after_silence
    FROM feed_rows
    WHERE shop IS NOT NULL
)
SELECT shop, min(received_at) AS run_start, max(received_at) AS run_end, count(*) AS records
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY shop ORDER BY received_at) AS run
      FROM marked)
GROUP BY shop, run
