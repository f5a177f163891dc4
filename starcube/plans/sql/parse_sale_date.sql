SELECT row_id, date_raw, day FROM parsed
