WITH calendar AS (
    SELECT shop,
           unnest(generate_series(min(day), max(max(day)) OVER (), INTERVAL 1 DAY))::DATE AS day
    FROM star
    GROUP BY shop
), inactive AS (
    SELECT *, day - (row_number() OVER (PARTITION BY shop ORDER BY day))::INTEGER AS run
    FROM calendar ANTI JOIN star USING (shop, day)
)
SELECT shop, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days,
       gap_end = (SELECT max(day) FROM star) AS ongoing
FROM inactive
GROUP BY shop, run
HAVING count(*) >= 14
