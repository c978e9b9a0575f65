SELECT * EXCLUDE (check_no) FROM quality_gate WHERE check_name = 'column_exists'
