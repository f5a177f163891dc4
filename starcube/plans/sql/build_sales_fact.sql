SELECT dense_rank() OVER (ORDER BY article) AS productid,
       dense_rank() OVER (ORDER BY shop) AS locationid, dense_rank() OVER (ORDER BY day) AS timeid,
       sum(salesunit)::BIGINT AS salesunit, sum(profit)::DOUBLE AS profit, count(*) AS records
FROM sales
GROUP BY article, shop, day
