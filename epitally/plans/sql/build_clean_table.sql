SELECT * EXCLUDE (age_rank) FROM clean_reports
