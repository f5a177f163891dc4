SELECT * FROM crosstab
