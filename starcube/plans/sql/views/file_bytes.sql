-- Each file's lines in hexadecimal, a space after every byte.
SELECT file_id, unnest(lines) AS bytes, generate_subscripts(lines, 1) AS line_no
FROM (SELECT file_id,
             regexp_split_to_array(regexp_replace(hex(content), '..', '\0 ', 'g'), '(0D )?0A ') AS lines
      FROM feed_files)
