SELECT year, region, sex,
       coalesce(sum(cases) FILTER (age_band = '0-4'), 0)::BIGINT AS age_0_4,
       coalesce(sum(cases) FILTER (age_band = '5-14'), 0)::BIGINT AS age_5_14,
       coalesce(sum(cases) FILTER (age_band = '15-19'), 0)::BIGINT AS age_15_19,
       coalesce(sum(cases) FILTER (age_band = '20-24'), 0)::BIGINT AS age_20_24,
       coalesce(sum(cases) FILTER (age_band = '25-49'), 0)::BIGINT AS age_25_49,
       coalesce(sum(cases) FILTER (age_band = '≥50'), 0)::BIGINT AS age_50_up,
       coalesce(sum(cases) FILTER (age_rank IS NULL), 0)::BIGINT AS age_other,
       coalesce(sum(cases), 0)::BIGINT AS total_cases
FROM selectable_reports GROUP BY ALL
