SELECT file_id, date_raw, shop, article, units_raw, profit_raw, field_count < 5 AS is_short
FROM file_records
