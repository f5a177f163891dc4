SELECT row_id, date_raw, shop, article, units_raw, profit_raw FROM feed_rows WHERE field_count >= 5
