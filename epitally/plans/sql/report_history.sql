SELECT report_id, row_number() OVER w::INT AS version_no, correction_id, is_delete,
       least(made_at, lead(made_at) OVER w) AS valid_from, lead(made_at) OVER w AS valid_to,
       year, region, age_band, sex, cases
FROM report_versions WHERE report_id IN (SELECT report_id FROM case_corrections)
WINDOW w AS (PARTITION BY report_id ORDER BY correction_id IS NOT NULL, made_at, correction_id)
