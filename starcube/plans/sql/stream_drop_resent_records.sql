SELECT DISTINCT batch_id, line_no, field_count, date_raw, shop, article, units_raw, profit_raw
FROM feed_rows
