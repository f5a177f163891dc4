SELECT row_id, profit::DOUBLE AS profit, salesunit, day, month(day)::INTEGER AS month,
       quarter(day)::INTEGER AS quarter, year(day)::INTEGER AS year
FROM parsed
