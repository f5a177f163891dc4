SELECT state, (row_number() OVER (PARTITION BY state ORDER BY article) - 1)::INTEGER AS pos,
       article, sum(salesunit)::BIGINT AS units
FROM star
GROUP BY state, article
QUALIFY pos < 10
