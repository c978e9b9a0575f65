SELECT 'silver' AS layer, * FROM clean_row_counts
