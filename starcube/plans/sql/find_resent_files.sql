SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS original_file_id,
       file_id <> original_file_id AS is_resent,
       count(*) OVER (PARTITION BY content) AS copies, octet_length(content) AS size_bytes
FROM feed_files
