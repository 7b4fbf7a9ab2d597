WITH reported AS (
    SELECT facility_id, month_no, sum(cases)::BIGINT AS value
    FROM dated_reports WHERE cases >= 0 GROUP BY ALL
), months AS (
    SELECT facility_id, region, month_no, year(month_start)::INT AS year, value,
           IF(value IS NULL, NULL, {'month': month_no, 'value': value}) AS point
    FROM facilities JOIN study_months ON true LEFT JOIN reported USING (facility_id, month_no)
    WHERE value IS NOT NULL OR coalesce(opened_on <= month_start, true)
        AND coalesce(closed_on >= last_day(month_start), true)
), flanked AS (
    SELECT *, max(point) OVER (PARTITION BY facility_id ORDER BY month_no) AS a,
           min(point) OVER (PARTITION BY facility_id ORDER BY month_no DESC) AS z
    FROM months
)
SELECT region, year, count(value) AS n_reported, count(*) - count(value) AS n_missing,
       coalesce(sum(value), 0)::BIGINT AS reported_cases,
       coalesce(sum(coalesce(
           a.value + (z.value - a.value) * (month_no - a.month) / (z.month - a.month),
           a.value, z.value)) FILTER (value IS NULL), 0) AS missed_cases,
       reported_cases + missed_cases AS adjusted_cases
FROM flanked GROUP BY region, year
