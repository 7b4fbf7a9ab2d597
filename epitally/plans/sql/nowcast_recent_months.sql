WITH used AS (
    SELECT *, datediff('month', month_start, submitted_at) AS delay FROM dated_reports
    WHERE submitted_at < '2024-01-01' AND cases > 0 AND region IS NOT NULL
), shares AS (
    SELECT m AS report_month, (
        SELECT sum(IF(delay <= 12 - m, cases, 0)) / sum(cases) FROM used
        WHERE year < 2023 AND delay <= 12
    ) AS completeness
    FROM range(1, 12) months(m)
)
SELECT region, used.report_month, sum(cases)::BIGINT AS known_cases, completeness,
       known_cases / nullif(completeness, 0) AS nowcast
FROM used JOIN shares USING (report_month) WHERE year = 2023
GROUP BY region, used.report_month, completeness
