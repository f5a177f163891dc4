SELECT coalesce(sum(salesunit), 0)::BIGINT AS units FROM star JOIN first_articles USING (article)
