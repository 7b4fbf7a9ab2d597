WITH ranked AS (
    SELECT year, region, coalesce(sum(cases), 0)::BIGINT AS total_cases,
           coalesce(total_cases / nullif(sum(total_cases) OVER w, 0) * 100, 0) AS pct,
           rank() OVER (w ORDER BY total_cases DESC)::INT AS place
    FROM selectable_reports JOIN region_register USING (region) GROUP BY year, region
    WINDOW w AS (PARTITION BY year)
)
SELECT ranked.*, earlier.place - ranked.place AS places_gained
FROM ranked LEFT JOIN ranked earlier
ON earlier.region = ranked.region AND earlier.year = ranked.year::BIGINT - 1
