WITH trends AS (
    SELECT request_id, cells.year, sum(cases)::BIGINT AS total
    FROM requested_regions
    JOIN (SELECT region, year, sum(cases) AS cases FROM selectable_reports GROUP BY ALL) cells
    USING (region)
    GROUP BY ALL
)
SELECT *, lag(year) OVER w AS prev_year, lag(total) OVER w AS prev_total,
       (total - prev_total) / nullif(prev_total, 0) * 100 AS change_pct
FROM trends
WINDOW w AS (PARTITION BY request_id ORDER BY year)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total DESC, year) = 1
    AND total IS NOT NULL
