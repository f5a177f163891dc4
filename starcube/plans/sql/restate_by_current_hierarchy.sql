WITH views AS (
    SELECT land, region, category, year, profit AS booked, 0 AS restated FROM star
    UNION ALL
    SELECT coalesce(s.land, f.land), coalesce(s.region, f.region), coalesce(a.category, f.category),
           year, 0, profit
    FROM star f
    LEFT JOIN known_shops s ON s.shop = f.shop AND s.sound
    LEFT JOIN known_articles a ON a.article = f.article AND a.sound
)
SELECT land, region, category, year, sum(booked)::DOUBLE AS booked_profit,
       sum(restated)::DOUBLE AS restated_profit, sum(restated - booked)::DOUBLE AS shift
FROM views
GROUP BY ALL
