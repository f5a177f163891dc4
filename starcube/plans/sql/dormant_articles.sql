SELECT article, category, price::DOUBLE AS price, last_sold,
       ((SELECT max(day) FROM star) - last_sold)::INTEGER AS idle_days, coalesce(shops, 0) AS shops
FROM known_articles
LEFT JOIN (SELECT article, max(day) AS last_sold, count(DISTINCT shop) AS shops
           FROM star WHERE salesunit > 0 GROUP BY article) USING (article)
WHERE last_sold IS NULL OR last_sold + 90 <= (SELECT max(day) FROM star)
