WITH shop_spellings AS (
    SELECT lower(trim(regexp_replace(shop, ' +', ' ', 'g'), ' ')) AS folded, min(shop) AS spelling
    FROM known_shops GROUP BY folded HAVING count(*) = 1
), article_spellings AS (
    SELECT lower(trim(regexp_replace(article, ' +', ' ', 'g'), ' ')) AS folded, min(article) AS spelling
    FROM known_articles GROUP BY folded HAVING count(*) = 1
), repaired AS (
    SELECT row_id, reject_reason AS old_reason, field_count, salesunit,
           coalesce(s.spelling, shop) AS shop, coalesce(a.spelling, article) AS article,
           CASE WHEN regexp_full_match(date_raw, '\d{4}-\d\d-\d\d') AND date_raw NOT LIKE '0000%'
                THEN try_cast(date_raw AS DATE) ELSE day END AS day,
           replace(split_part(profit_raw, ',', 1), '.', '') || '.' || split_part(profit_raw, ',', 2)
               AS amount,
           CASE WHEN len(string_split(profit_raw, ',')) <> 2 THEN profit
                WHEN regexp_full_match(amount, '[ \t]*[+-]?(\d+\.\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
                THEN try_cast(amount AS DECIMAL(18, 2)) END AS profit
    FROM screened
    LEFT JOIN shop_spellings s ON s.folded = lower(trim(regexp_replace(shop, ' +', ' ', 'g'), ' '))
    LEFT JOIN article_spellings a
           ON a.folded = lower(trim(regexp_replace(article, ' +', ' ', 'g'), ' '))
    WHERE reject_reason IS NOT NULL
)
SELECT row_id, old_reason,
       CASE WHEN field_count < 5 THEN 'short_row'
            WHEN profit IS NULL THEN 'bad_profit'
            WHEN salesunit IS NULL THEN 'bad_units'
            WHEN salesunit = 0 OR profit = 0 THEN 'zero_measure'
            WHEN s.shop IS NULL THEN 'unknown_shop'
            WHEN a.article IS NULL THEN 'unknown_article'
            WHEN day IS NULL THEN 'bad_date'
            WHEN NOT s.sound OR NOT a.sound THEN 'bad_master' END AS new_reason,
       if(new_reason IS NULL, day, NULL) AS day,
       if(new_reason IS NULL, r.shop, NULL) AS shop,
       if(new_reason IS NULL, r.article, NULL) AS article,
       if(new_reason IS NULL, salesunit, NULL) AS salesunit,
       if(new_reason IS NULL, profit::DOUBLE, NULL) AS profit
FROM repaired r
LEFT JOIN known_shops s ON s.shop = r.shop
LEFT JOIN known_articles a ON a.article = r.article
