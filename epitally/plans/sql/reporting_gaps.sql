SELECT facility_id, (month_start + INTERVAL 1 MONTH)::DATE AS first_missing,
       (lead(month_start) OVER w - INTERVAL 1 MONTH)::DATE AS last_missing,
       (lead(month_no) OVER w - month_no - 1)::INT AS n_months
FROM (SELECT DISTINCT facility_id, month_no, month_start FROM dated_reports)
WHERE facility_id IS NOT NULL
WINDOW w AS (PARTITION BY facility_id ORDER BY month_no)
QUALIFY n_months >= 3
