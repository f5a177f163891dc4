SELECT row_id, reject_reason, date_raw, shop, article, units_raw, profit_raw
FROM screened
WHERE reject_reason IS NOT NULL
