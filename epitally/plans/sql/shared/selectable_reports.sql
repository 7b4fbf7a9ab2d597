SELECT * FROM clean_reports WHERE year IS NOT NULL AND region IS NOT NULL
