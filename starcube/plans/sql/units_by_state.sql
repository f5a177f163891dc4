SELECT state, sum(salesunit)::BIGINT AS units FROM star GROUP BY state
