SELECT year, facility_id, total, row_number() OVER ranked AS place,
       sum(total) OVER ranked / sum(total) OVER whole * 100 AS cumulative_pct,
       (sum(total) OVER ranked - total) * 5 < sum(total) OVER whole * 4 AS is_core
FROM (
    SELECT year, facility_id, sum(cases)::BIGINT AS total FROM clean_reports
    WHERE year IS NOT NULL AND facility_id IS NOT NULL GROUP BY ALL HAVING total > 0
)
WINDOW whole AS (PARTITION BY year), ranked AS (PARTITION BY year ORDER BY total DESC, facility_id)
