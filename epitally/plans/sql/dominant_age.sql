SELECT year, region, age_band, sum(cases)::BIGINT AS total,
       coalesce(total / nullif(sum(total) OVER (PARTITION BY year, region), 0) * 100, 0) AS pct
FROM selectable_reports WHERE cases IS NOT NULL GROUP BY year, region, age_rank, age_band
QUALIFY row_number() OVER (PARTITION BY year, region ORDER BY total DESC, age_rank, age_band) = 1
