WITH trials AS (
    SELECT file_id, bytes, unnest(['US-ASCII', 'UTF-8', 'ISO-8859-2', 'windows-1250']) AS charset,
           unnest([NOT regexp_matches(bytes, '[89A-F][0-9A-F] '),
                   try(decode(unhex(replace(bytes, ' ', '')))) IS NOT NULL,
                   true,
                   NOT regexp_matches(bytes, '(81|83|88|90|98) ')]) AS decodes
    FROM file_bytes
)
SELECT file_id, charset, count(*) FILTER (bytes <> '') AS line_count,
       count(*) FILTER (bytes <> '' AND decodes) AS decodable_lines,
       line_count = decodable_lines AS fully_decodes
FROM trials
GROUP BY file_id, charset
