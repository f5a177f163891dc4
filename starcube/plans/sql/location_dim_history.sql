WITH entries AS (
    SELECT shop, land, region, state, locationid FROM locationdim
    UNION ALL
    SELECT shop, land, region, state, NULL FROM known_shops WHERE sound
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY shop ORDER BY locationid NULLS LAST) AS place,
           row_number() OVER (PARTITION BY shop, land, region, state ORDER BY locationid NULLS LAST)
               AS place_among_equals
    FROM entries
)
SELECT shop, (row_number() OVER (PARTITION BY shop ORDER BY min(place)))::INTEGER AS version,
       land, region, state, min(locationid) AS first_locationid, max(locationid) AS last_locationid,
       bool_or(locationid IS NULL) AS is_current
FROM runs
GROUP BY shop, land, region, state, place - place_among_equals
