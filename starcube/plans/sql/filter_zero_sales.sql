SELECT row_id, salesunit, profit::DOUBLE AS profit FROM parsed WHERE salesunit <> 0 AND profit <> 0
