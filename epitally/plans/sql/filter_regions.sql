SELECT * EXCLUDE (age_rank) FROM clean_reports WHERE region IN (FROM focus_regions)
