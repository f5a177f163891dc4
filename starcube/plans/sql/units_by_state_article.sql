SELECT state, article, sum(salesunit)::BIGINT AS units,
       (sum(sum(salesunit)) OVER (PARTITION BY state))::BIGINT AS state_units
FROM star
GROUP BY state, article
