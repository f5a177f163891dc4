WITH marked AS (
    SELECT *, string_split(coalesce(date_raw, ''), '.') AS parts,
           reject_reason IN ('unknown_shop', 'unknown_article') OR reject_reason = 'bad_date'
           AND [regexp_full_match(p, '\s*[+-]?\d+\s*') FOR p IN parts[2:]] <> [true, true]
               AS causes_shift
    FROM screened
), placed AS (
    SELECT *, min(line_no) FILTER (causes_shift) OVER (PARTITION BY batch_id) AS first_shifted_line
    FROM marked
)
SELECT batch_id, first_shifted_line, count(*) FILTER (causes_shift) AS shifts,
       count(*) FILTER (reject_reason IS NULL AND line_no > first_shifted_line) AS misbooked_sales,
       coalesce(sum(profit) FILTER (reject_reason IS NULL AND line_no > first_shifted_line), 0)::DOUBLE
           AS misbooked_profit
FROM placed
GROUP BY batch_id, first_shifted_line
