SELECT year, age_band, total,
       coalesce(total / nullif(sum(total) OVER (PARTITION BY year), 0) * 100, total * 0) AS pct
FROM (SELECT year, age_band, sum(cases)::BIGINT AS total FROM selectable_reports GROUP BY ALL)
