SELECT year, region, count(report_id) AS n_rows, count(report_id) = 0 AS is_empty,
       coalesce(sum(cases), 0)::BIGINT AS total_cases
FROM (
    SELECT unnest((SELECT list(DISTINCT tahun) FROM case_reports)) AS year, region
    FROM (SELECT DISTINCT region FROM clean_reports)
)
LEFT JOIN clean_reports USING (year, region)
WHERE year IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
