WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY shop, day) AS basket, class FROM star
    WHERE salesunit > 0
), weighted AS (
    SELECT *, max(basket) OVER () AS n, count(*) OVER (PARTITION BY class) / n AS support FROM items
), occurrences AS (
    SELECT a.class AS class_a, b.class AS class_b, c.class AS class_c, a.n,
           a.support * b.support * c.support AS expected
    FROM weighted a JOIN weighted b USING (basket) JOIN weighted c USING (basket)
    WHERE a.class < b.class AND b.class < c.class
    UNION ALL
    SELECT a.class, b.class, NULL, a.n, a.support * b.support
    FROM weighted a JOIN weighted b USING (basket)
    WHERE a.class < b.class
)
SELECT class_a, class_b, class_c, count(*) AS baskets, baskets / n AS support,
       support / expected AS lift
FROM occurrences
GROUP BY class_a, class_b, class_c, n, expected
HAVING 500 * baskets >= n
