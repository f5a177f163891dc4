WITH years AS (
    SELECT year FROM star INTERSECT SELECT year + 1 FROM star
), articles AS (
    SELECT category, article, y.year,
           sum(if(s.year < y.year, salesunit, 0)) AS u0, sum(if(s.year = y.year, salesunit, 0)) AS u1,
           sum(if(s.year < y.year, profit, 0)) AS p0, sum(if(s.year = y.year, profit, 0)) AS p1
    FROM star s
    JOIN years y ON s.year IN (y.year, y.year - 1)
    GROUP BY category, article, y.year
)
SELECT category, year, sum(p0)::DOUBLE AS previous_profit, sum(p1)::DOUBLE AS profit,
       sum(if(u0 > 0 AND u1 > 0, (u1 - u0) * p0::DOUBLE / u0, 0)) AS volume_effect,
       sum(if(u0 > 0 AND u1 > 0, p1 - u1 * p0::DOUBLE / u0, 0)) AS rate_effect,
       sum(if(u0 > 0 AND u1 > 0, 0, p1 - p0))::DOUBLE AS range_effect
FROM articles
GROUP BY category, year
