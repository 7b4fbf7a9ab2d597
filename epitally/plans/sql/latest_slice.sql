SELECT * EXCLUDE (age_rank) FROM selectable_reports
WHERE year = (SELECT max(tahun) FROM case_reports)
