WITH splits AS (
    SELECT s.region, s.month_start AS shift_month,
           avg(m.total) FILTER (m.month_no < s.month_no) AS mean_before,
           avg(m.total) FILTER (m.month_no >= s.month_no) AS mean_after,
           s.month_no * var_pop(m.total) FILTER (m.month_no < s.month_no)
           + (60 - s.month_no) * var_pop(m.total) FILTER (m.month_no >= s.month_no) AS squares
    FROM monthly_totals s JOIN monthly_totals m USING (region)
    WHERE s.month_no BETWEEN 6 AND 54
    GROUP BY s.region, s.month_no, s.month_start
    HAVING min(m.total) < max(m.total)
)
SELECT * EXCLUDE (squares) FROM splits
QUALIFY row_number() OVER (PARTITION BY region ORDER BY round(squares, 7), shift_month) = 1
