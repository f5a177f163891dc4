SELECT row_id, article, category, family, class, price::DOUBLE AS price
FROM feed_rows
LEFT JOIN known_articles USING (article)
