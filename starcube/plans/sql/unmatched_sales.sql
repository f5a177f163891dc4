WITH unknown AS (
    SELECT 'shop' AS kind, shop AS name, received_at,
           EXISTS (FROM shopid m WHERE m.name = shop) AS in_master
    FROM feed_rows ANTI JOIN known_shops USING (shop)
    UNION ALL
    SELECT 'article', article, received_at, EXISTS (FROM articleid m WHERE m.name = article)
    FROM feed_rows ANTI JOIN known_articles USING (article)
)
SELECT kind, name, count(*) AS records, min(received_at) AS first_received,
       max(received_at) AS last_received, in_master
FROM unknown
WHERE name IS NOT NULL
GROUP BY ALL
