WITH firsts AS (
    SELECT facility_id, month_start, min(submitted_at) AS first_at FROM dated_reports GROUP BY ALL
)
SELECT region, month_start, count(*) AS n_expected, count(first_at) AS n_reported,
       count(*) FILTER (first_at < month_start + INTERVAL 1 MONTH + INTERVAL 10 DAY) AS n_on_time,
       n_reported / n_expected * 100 AS reported_pct
FROM facilities
JOIN study_months ON coalesce(opened_on <= month_start, true)
    AND coalesce(closed_on >= last_day(month_start), true)
LEFT JOIN firsts USING (facility_id, month_start)
GROUP BY region, month_start
