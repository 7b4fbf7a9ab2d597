SELECT 'cases_2022_filtered_20240131' AS export_name, * EXCLUDE (has_region)
FROM csv_reports WHERE year = 2022 AND region IN (FROM focus_regions)
