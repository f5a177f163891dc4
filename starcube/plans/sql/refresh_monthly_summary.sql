SELECT shop, category, year, month, sum(salesunit)::BIGINT AS total_units,
       sum(profit)::DOUBLE AS total_profit, count(row_id) AS feed_records
FROM (SELECT shop, category, year, month, salesunit, profit, row_id FROM sales
      UNION ALL
      SELECT shop, category, year, month, salesunit, profit, NULL FROM star)
GROUP BY ALL
