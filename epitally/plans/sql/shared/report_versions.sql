SELECT DISTINCT report_id, NULL AS correction_id, false AS is_delete, submitted_at AS made_at,
       year, region, age_band, sex, cases
FROM clean_reports
UNION ALL
SELECT report_id, correction_id, is_delete, corrected_at, year, region, age_band, sex, cases
FROM clean_corrections
