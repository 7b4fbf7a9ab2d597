SELECT year, region, row_number() OVER (w ORDER BY total DESC, facility_id)::INT AS place,
       facility_id, facility_name, total,
       coalesce(total / nullif(sum(total) OVER w, 0) * 100, 0) AS pct
FROM (
    SELECT year, region, facility_id, sum(cases)::BIGINT AS total
    FROM selectable_reports WHERE facility_id IS NOT NULL AND cases IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT facility_id, facility_name FROM facilities) USING (facility_id)
WINDOW w AS (PARTITION BY year, region)
QUALIFY place <= 5
