SELECT 'bronze' AS layer, * FROM export_row_counts UNION ALL SELECT 'silver', * FROM clean_row_counts
