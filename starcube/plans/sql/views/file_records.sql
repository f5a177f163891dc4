WITH alphabet AS (
    -- The characters of ISO-8859-2 from byte 161 on; 173 is the soft hyphen.
    SELECT 'Ą˘Ł¤ĽŚ§¨ŠŞŤŹ' || chr(173) || 'ŽŻ°ą˛ł´ľśˇ¸šşťź˝žż'
           || 'ŔÁÂĂÄĹĆÇČÉĘËĚÍÎĎĐŃŇÓÔŐÖ×ŘŮÚŰÜÝŢßŕáâăäĺćçčéęëěíîďđńňóôőö÷řůúűüýţ˙' AS upper_half
), lines AS (
    SELECT file_id, array_to_string([
               CASE WHEN code < 161 THEN chr(code) ELSE upper_half[code - 160] END
               FOR code IN [('0x' || byte)::INTEGER FOR byte IN string_split(trim(bytes), ' ')]
           ], '') AS line
    FROM file_bytes, alphabet
    WHERE line_no > 1 AND bytes <> ''
), split AS (
    SELECT file_id, [
               CASE WHEN field LIKE '|%|' THEN replace(field[2:-2], '||', '|') ELSE field END
               FOR field IN regexp_extract_all(line || ';', '(\|(?:[^|]|\|\|)*\||[^;]*);', 1)
           ] AS fields
    FROM lines
)
SELECT file_id, len(fields) AS field_count, fields[1] AS date_raw, fields[2] AS shop,
       fields[3] AS article, fields[4] AS units_raw, fields[5] AS profit_raw
FROM split
