WITH days AS (
    SELECT state, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM star
    GROUP BY state
)
SELECT d.state, d.day, coalesce(sum(s.profit) FILTER (s.day = d.day), 0)::DOUBLE AS profit,
       coalesce(sum(s.profit) FILTER (s.day > d.day - 7), 0)::DOUBLE AS profit_7d,
       coalesce(sum(s.profit), 0)::DOUBLE AS profit_28d, count(DISTINCT article) AS articles_28d
FROM days d
LEFT JOIN star s ON s.state = d.state AND s.day BETWEEN d.day - 27 AND d.day
GROUP BY d.state, d.day
