SELECT 'p' || (row_number() OVER (ORDER BY article) - 1) AS slot, article
FROM productdim
GROUP BY article
ORDER BY article
LIMIT 10
