SELECT received_on, sum(n)::BIGINT AS records,
       coalesce(sum(n) FILTER (reject_reason IS NOT NULL), 0)::BIGINT AS rejected,
       rejected / records AS reject_rate,
       any_value(reject_reason ORDER BY n DESC, reject_reason) AS top_reason,
       10 * rejected > records AS alert
FROM (SELECT received_at::DATE AS received_on, reject_reason, count(*) AS n FROM screened GROUP BY ALL)
GROUP BY received_on
