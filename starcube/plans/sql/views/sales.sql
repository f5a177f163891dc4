SELECT * FROM screened WHERE reject_reason IS NULL
