WITH facts AS (
    SELECT *, date_trunc('quarter', min(day) OVER (PARTITION BY article))::DATE AS cohort_start
    FROM star
    WHERE salesunit > 0
)
SELECT cohort_start, date_diff('quarter', cohort_start, day)::INTEGER AS age, cohort_articles,
       count(DISTINCT article) AS active_articles, active_articles / cohort_articles AS active_share,
       sum(salesunit)::BIGINT AS units, sum(profit)::DOUBLE AS profit
FROM facts
JOIN (SELECT cohort_start, count(DISTINCT article) AS cohort_articles FROM facts GROUP BY ALL)
     USING (cohort_start)
GROUP BY cohort_start, age, cohort_articles
