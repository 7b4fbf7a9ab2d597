SELECT * EXCLUDE (age_rank) FROM clean_reports WHERE year = 2022
