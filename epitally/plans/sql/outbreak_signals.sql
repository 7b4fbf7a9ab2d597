SELECT region, month_start, total, avg(total) OVER w AS baseline,
       baseline + 3 * stddev_samp(total) OVER w AS threshold
FROM monthly_totals
WINDOW w AS (PARTITION BY region ORDER BY month_no ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY month_no >= 12 AND total >= 5 AND total > threshold + 1e-9
