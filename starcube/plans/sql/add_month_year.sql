SELECT row_id, day, month(day)::INTEGER AS month, year(day)::INTEGER AS year FROM parsed
