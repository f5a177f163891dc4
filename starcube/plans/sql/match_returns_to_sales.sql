SELECT r.row_id, r.shop, r.article, r.day, p.row_id AS sale_row_id,
       (r.day - p.day)::INTEGER AS days_since_sale
FROM (FROM sales WHERE salesunit < 0) r
LEFT JOIN (FROM sales WHERE salesunit > 0) p
       ON p.shop = r.shop AND p.article = r.article AND p.day <= r.day
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY p.day DESC, p.row_id DESC) = 1
