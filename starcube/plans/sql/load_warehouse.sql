SELECT dense_rank() OVER (ORDER BY article) AS productid,
       dense_rank() OVER (ORDER BY shop) AS locationid,
       dense_rank() OVER (ORDER BY day) AS timeid, *
FROM (SELECT land, region, state, shop, category, family, class, article, price::DOUBLE AS price,
             day, month, quarter, year,
             sum(salesunit)::BIGINT AS salesunit, sum(profit)::DOUBLE AS profit
      FROM sales
      GROUP BY ALL)
