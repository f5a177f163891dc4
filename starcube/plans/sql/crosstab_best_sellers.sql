WITH best AS (
    SELECT article, 'p' || (row_number() OVER (ORDER BY sum(salesunit) DESC, article) - 1) AS slot
    FROM star GROUP BY article ORDER BY sum(salesunit) DESC, article LIMIT 10
)
SELECT shop, year, grouping(shop, year)::INTEGER AS grouping_id,
       sum(if(slot = 'p0', salesunit, 0))::BIGINT AS p0,
       sum(if(slot = 'p1', salesunit, 0))::BIGINT AS p1,
       sum(if(slot = 'p2', salesunit, 0))::BIGINT AS p2,
       sum(if(slot = 'p3', salesunit, 0))::BIGINT AS p3,
       sum(if(slot = 'p4', salesunit, 0))::BIGINT AS p4,
       sum(if(slot = 'p5', salesunit, 0))::BIGINT AS p5,
       sum(if(slot = 'p6', salesunit, 0))::BIGINT AS p6,
       sum(if(slot = 'p7', salesunit, 0))::BIGINT AS p7,
       sum(if(slot = 'p8', salesunit, 0))::BIGINT AS p8,
       sum(if(slot = 'p9', salesunit, 0))::BIGINT AS p9,
       sum(if(slot IS NULL, salesunit, 0))::BIGINT AS other_units, sum(salesunit)::BIGINT AS total
FROM star
LEFT JOIN best USING (article)
GROUP BY ROLLUP (shop, year)
HAVING count(*) > 0
