SELECT state, year, quarter, sum(salesunit)::BIGINT AS units FROM star GROUP BY ALL
