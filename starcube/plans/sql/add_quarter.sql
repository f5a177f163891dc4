SELECT row_id, day, ((month(day) + 2) // 3)::INTEGER AS quarter FROM parsed
