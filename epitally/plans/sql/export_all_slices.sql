SELECT year, region, count(*) AS n_rows, coalesce(sum(cases), 0)::BIGINT AS total_cases,
       count(DISTINCT nullif(age_band, '')) AS n_age_bands
FROM selectable_reports JOIN region_register USING (region)
GROUP BY ALL
