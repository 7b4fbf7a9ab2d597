SELECT region, month_start, total,
       sum(total) OVER this_year::BIGINT AS year_to_date,
       IF(month_no >= 11, sum(total) OVER (w ROWS 11 PRECEDING), NULL)::BIGINT AS last_12,
       (total - lag(total, 12) OVER w) / nullif(lag(total, 12) OVER w, 0) * 100 AS change_pct
FROM monthly_totals
WINDOW w AS (PARTITION BY region ORDER BY month_no),
       this_year AS (PARTITION BY region, month_no // 12 ORDER BY month_no)
