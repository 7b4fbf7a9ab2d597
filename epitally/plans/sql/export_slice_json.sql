SELECT 'cases_2023_filtered_20240131' AS export_name, * EXCLUDE (age_rank)
FROM selectable_reports WHERE year = 2023
