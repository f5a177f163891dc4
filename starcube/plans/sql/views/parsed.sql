SELECT *,
       CASE WHEN regexp_full_match(profit_raw,
                                   '[ \t]*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?[ \t]*')
            THEN try_cast(replace(profit_raw, ',', '.') AS DECIMAL(18, 2)) END AS profit,
       CASE WHEN regexp_full_match(units_raw, '[ \t]*[+-]?\d+[ \t]*')
            THEN try_cast(units_raw AS INTEGER) END AS salesunit,
       CASE WHEN regexp_full_match(date_raw, '\d\d?\.\d\d?\.\d{4}') AND date_raw NOT LIKE '%0000'
            THEN try_strptime(date_raw, '%d.%m.%Y')::DATE END AS day
FROM feed_rows
