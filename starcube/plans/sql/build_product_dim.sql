SELECT DISTINCT dense_rank() OVER (ORDER BY article) AS productid, category, family, class,
       price::DOUBLE AS price, article
FROM sales
