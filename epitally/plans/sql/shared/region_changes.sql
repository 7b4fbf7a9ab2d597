SELECT region, year, total, lag(year) OVER w AS prev_year, lag(total) OVER w AS prev_total,
       (total - prev_total) / nullif(prev_total, 0) * 100 AS change_pct
FROM (SELECT region, year, sum(cases)::BIGINT AS total FROM selectable_reports GROUP BY ALL)
WINDOW w AS (PARTITION BY region ORDER BY year)
