SELECT year, age_band, sum(cases)::BIGINT AS total,
       row_number() OVER (PARTITION BY year ORDER BY age_rank, age_band)::INT AS position
FROM selectable_reports GROUP BY year, age_rank, age_band
