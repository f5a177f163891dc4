SELECT outcome, count(row_id) AS records,
       count(row_id) / nullif((SELECT count(*) FROM feed_rows), 0) AS share,
       coalesce(sum(profit), 0)::DOUBLE AS readable_profit
FROM (SELECT unnest(['accepted', 'short_row', 'bad_profit', 'bad_units', 'zero_measure',
                     'unknown_shop', 'unknown_article', 'bad_date', 'bad_master']) AS outcome)
LEFT JOIN screened ON outcome = coalesce(reject_reason, 'accepted')
GROUP BY outcome
