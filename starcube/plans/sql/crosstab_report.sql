SELECT row_number() OVER (ORDER BY state NULLS LAST, quarter NULLS LAST, year) AS line_no, *
FROM crosstab
