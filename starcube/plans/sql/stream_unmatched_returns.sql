WITH kept AS (
    FROM parsed
    WHERE field_count >= 5 AND shop IS NOT NULL AND article IS NOT NULL
      AND salesunit <> 0 AND profit <> 0
)
SELECT row_id, shop, article, received_at, salesunit, profit::DOUBLE AS profit
FROM kept r
WHERE salesunit < 0 AND NOT EXISTS (
    FROM kept s
    WHERE s.shop = r.shop AND s.article = r.article
      AND s.salesunit = -r.salesunit::BIGINT AND s.profit = -r.profit
      AND s.received_at BETWEEN r.received_at - INTERVAL 30 DAY AND r.received_at
)
