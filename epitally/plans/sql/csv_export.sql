SELECT * EXCLUDE (has_region) FROM csv_reports
