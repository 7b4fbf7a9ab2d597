SELECT 'cases_' || year || '_filtered_20240131' AS export_name, * EXCLUDE (has_region)
FROM csv_reports WHERE has_region AND year = (SELECT max(tahun) FROM case_reports)
