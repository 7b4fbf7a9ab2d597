WITH known AS (
    SELECT as_of::DATE AS as_of, year, cases, is_delete
    FROM generate_series(DATE '2019-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) cutoffs(as_of)
    JOIN report_versions ON made_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, report_id
        ORDER BY correction_id IS NULL, made_at DESC, correction_id DESC) = 1
)
SELECT as_of, year, count(*) AS n_reports, coalesce(sum(cases), 0)::BIGINT AS total_cases
FROM known WHERE NOT is_delete GROUP BY ALL
