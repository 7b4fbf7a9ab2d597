SELECT year, region, age_band, sex, count(*) AS n_reports, sum(cases)::BIGINT AS total
FROM final_reports GROUP BY ALL
