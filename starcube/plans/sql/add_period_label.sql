SELECT state, year, quarter, sum(salesunit)::BIGINT AS units,
       format('{}, Quarter {}, {}', state, quarter, year) AS label
FROM star
GROUP BY state, year, quarter
