SELECT * EXCLUDE (label, total_shown, grouping_id) FROM crosstab WHERE grouping_id = 0
