SELECT * EXCLUDE (age_rank) FROM clean_reports WHERE year = 2022 AND region IN (FROM focus_regions)
