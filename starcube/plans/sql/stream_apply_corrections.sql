SELECT shop, year, month, count(*) AS records, sum(salesunit)::BIGINT AS total_units,
       sum(profit)::DOUBLE AS total_profit
FROM (FROM screened
      QUALIFY row_number() OVER (PARTITION BY batch_id, line_no
                                 ORDER BY received_at DESC, row_id DESC) = 1)
WHERE reject_reason IS NULL
GROUP BY ALL
