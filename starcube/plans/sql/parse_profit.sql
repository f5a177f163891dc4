SELECT row_id, profit_raw, profit::DOUBLE AS profit FROM parsed
