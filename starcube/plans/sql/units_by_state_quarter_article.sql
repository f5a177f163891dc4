SELECT state, year, quarter, article, sum(salesunit)::BIGINT AS units FROM star GROUP BY ALL
