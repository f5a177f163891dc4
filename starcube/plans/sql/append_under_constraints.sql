WITH taken AS (
    SELECT DISTINCT article, shop, day, true AS is_taken
    FROM star
    WHERE productid IN (SELECT max(productid) FROM productdim GROUP BY article)
      AND locationid IN (SELECT max(locationid) FROM locationdim GROUP BY shop)
      AND timeid IN (SELECT max(timeid) FROM timedim GROUP BY day)
), judged AS (
    SELECT *, reject_reason IS NULL OR reject_reason = 'bad_master' AS counts,
           [land, region, state, shop, category, family, class, article] AS names
    FROM screened LEFT JOIN taken USING (article, shop, day)
)
SELECT batch_id, count(*) FILTER (counts) AS candidates,
       count(*) FILTER (counts AND (list_count(names) < 8 OR price IS NULL)) AS null_violations,
       count(*) FILTER (counts AND list_max([length(n) FOR n IN names]) > 255) AS length_violations,
       count(*) FILTER (counts AND is_taken) AS key_violations,
       if(null_violations + length_violations + key_violations > 0, 'refused', 'appended') AS status,
       if(status = 'refused', 0, sum(if(counts, salesunit, 0)))::BIGINT AS added_units,
       if(status = 'refused', 0, sum(if(counts, profit, 0)))::DOUBLE AS added_profit
FROM judged
GROUP BY batch_id
