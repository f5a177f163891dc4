SELECT article, articleid, category, family, class, price::DOUBLE AS price, candidates
FROM known_articles
