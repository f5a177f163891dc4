WITH full_years AS (
    SELECT land, region, shop, year, sum(profit) AS amount
    FROM star
    GROUP BY ALL
    HAVING count(DISTINCT quarter) FILTER (quarter BETWEEN 1 AND 4) = 4
)
SELECT land, region, this.year, count(*) AS shops, sum(this.amount)::DOUBLE AS profit,
       sum(earlier.amount)::DOUBLE AS previous_profit,
       sum(this.amount - earlier.amount)::DOUBLE / nullif(abs(previous_profit), 0) AS growth
FROM full_years this
JOIN full_years earlier USING (land, region, shop)
WHERE earlier.year = this.year - 1
GROUP BY land, region, this.year
