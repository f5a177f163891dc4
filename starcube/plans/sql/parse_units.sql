SELECT row_id, units_raw, salesunit FROM parsed
