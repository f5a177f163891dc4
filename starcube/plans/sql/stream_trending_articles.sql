SELECT window_start, category,
       (row_number() OVER (PARTITION BY window_start, category
                           ORDER BY sum(salesunit) DESC, article))::INTEGER AS place,
       article, sum(salesunit)::BIGINT AS units
FROM (SELECT *, day - (isodow(day) - 1 + unnest([0, 7, 14, 21]))::INTEGER AS window_start FROM sales)
GROUP BY window_start, category, article
QUALIFY place <= 3
