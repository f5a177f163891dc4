WITH months AS (
    SELECT state, category, date_trunc('month', day) AS first_day, sum(profit) AS amount
    FROM star
    GROUP BY ALL
)
SELECT m.state, m.category, year(m.first_day)::INTEGER AS year, month(m.first_day)::INTEGER AS month,
       m.amount::DOUBLE AS profit,
       (sum(m.amount) OVER (PARTITION BY m.state, m.category, year(m.first_day)
                            ORDER BY m.first_day))::DOUBLE AS year_to_date,
       p.amount::DOUBLE AS previous_month, y.amount::DOUBLE AS previous_year,
       (m.amount - y.amount)::DOUBLE / nullif(abs(y.amount), 0)::DOUBLE AS yearly_growth
FROM months m
LEFT JOIN months p ON p.state = m.state AND p.category = m.category
                  AND p.first_day + INTERVAL 1 MONTH = m.first_day
LEFT JOIN months y ON y.state = m.state AND y.category = m.category
                  AND y.first_day + INTERVAL 1 YEAR = m.first_day
