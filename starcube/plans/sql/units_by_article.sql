SELECT article, slot, coalesce(sum(salesunit), 0)::BIGINT AS units, count(salesunit) AS fact_rows
FROM (SELECT DISTINCT article FROM productdim)
LEFT JOIN first_articles USING (article)
LEFT JOIN star USING (article)
GROUP BY ALL
