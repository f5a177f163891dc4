SELECT CASE grouping(state, quarter, year)
            WHEN 0 THEN format('{}, Quarter {}, {}', state, quarter, year)
            WHEN 3 THEN 'Total' ELSE 'Table Total' END AS label,
       state, quarter, year,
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
       sum(salesunit)::BIGINT AS total,
       sum(if(slot IS NULL, 0, salesunit))::BIGINT AS total_shown,
       grouping(state, quarter, year)::INTEGER AS grouping_id
FROM star
LEFT JOIN first_articles USING (article)
GROUP BY GROUPING SETS ((state, quarter, year), (state), ())
HAVING count(*) > 0
