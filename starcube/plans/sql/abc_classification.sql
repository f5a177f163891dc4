WITH articles AS (
    SELECT article, sum(profit) AS amount FROM star GROUP BY article
), earners AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS so_far,
           sum(amount) OVER () AS total
    FROM articles
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, article)
)
SELECT article, amount::DOUBLE AS profit, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 5 < total * 4 THEN 'A'
            WHEN (so_far - amount) * 20 < total * 19 THEN 'B' ELSE 'C' END AS grade
FROM articles
LEFT JOIN earners USING (article, amount)
