WITH judged AS (
    SELECT *, median(cases) OVER (PARTITION BY facility_id) AS median_cases
    FROM (SELECT DISTINCT report_id, facility_id, cases FROM clean_reports)
    WHERE facility_id IS NOT NULL AND cases IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY facility_id) >= 10
)
SELECT *, median(abs(cases - median_cases)) OVER (PARTITION BY facility_id) AS mad
FROM judged
QUALIFY abs(cases - median_cases) > 10 * greatest(mad, 1)
