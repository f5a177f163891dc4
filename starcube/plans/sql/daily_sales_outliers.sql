WITH days AS (
    SELECT shop, day, sum(salesunit)::BIGINT AS units FROM star GROUP BY ALL
), medians AS (
    SELECT shop, median(units) AS median_units FROM days GROUP BY shop HAVING count(*) >= 20
), spreads AS (
    SELECT shop, median_units, median(abs(units - median_units)) AS spread
    FROM days JOIN medians USING (shop)
    GROUP BY shop, median_units
)
SELECT shop, day, units, median_units, spread, (units - median_units) / spread AS score
FROM days
JOIN spreads USING (shop)
WHERE spread > 0 AND abs(units - median_units) > 5 * spread
