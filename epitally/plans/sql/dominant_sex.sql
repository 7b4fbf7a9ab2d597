SELECT year, region, age_band, sex, sum(cases)::BIGINT AS total,
       coalesce(total / nullif(sum(total) OVER w, 0) * 100, 0) AS pct
FROM selectable_reports WHERE cases IS NOT NULL GROUP BY year, region, age_band, sex
WINDOW w AS (PARTITION BY year, region, age_band)
QUALIFY row_number() OVER (w ORDER BY total DESC, sex) = 1
