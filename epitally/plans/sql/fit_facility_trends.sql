WITH lines AS (
    SELECT facility_id, count(*) AS n_months, regr_slope(y, month_no) AS b,
           regr_intercept(y, month_no) AS a, IF(min(y) < max(y), corr(y, month_no) ** 2, NULL) AS r
    FROM (
        SELECT facility_id, month_no, sum(cases) AS y FROM dated_reports
        WHERE facility_id IS NOT NULL AND cases IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL HAVING n_months >= 6
)
SELECT facility_id, n_months, IF(abs(b) < 1e-9, 0, b) AS slope,
       IF(abs(a) < 1e-9, 0, a) AS intercept, IF(r < 1e-9, 0, r) AS r_squared
FROM lines
