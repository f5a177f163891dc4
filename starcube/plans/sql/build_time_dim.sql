SELECT DISTINCT dense_rank() OVER (ORDER BY day) AS timeid, day, month, year, quarter FROM sales
