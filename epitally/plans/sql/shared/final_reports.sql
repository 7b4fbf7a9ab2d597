SELECT DISTINCT report_id, year, region, age_band, sex, cases, false AS is_corrected
FROM clean_reports WHERE report_id NOT IN (SELECT report_id FROM case_corrections)
UNION ALL
SELECT report_id, year, region, age_band, sex, cases, true
FROM clean_corrections
QUALIFY NOT is_delete
    AND row_number() OVER (
        PARTITION BY report_id ORDER BY corrected_at DESC, correction_id DESC) = 1
