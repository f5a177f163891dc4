SELECT batch_id, count(*) AS records, count(*) - count(DISTINCT line_no) AS resent_records,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no > 0) AS missing_lines,
       count(*) - count(reject_reason) AS accepted, count(reject_reason) AS rejected,
       coalesce(sum(salesunit) FILTER (reject_reason IS NULL), 0)::BIGINT AS accepted_units,
       coalesce(sum(profit) FILTER (reject_reason IS NULL), 0)::DOUBLE AS accepted_profit,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM screened
GROUP BY batch_id
