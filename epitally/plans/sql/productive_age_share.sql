SELECT year, region, coalesce(sum(cases), 0)::BIGINT AS total_cases,
       coalesce(sum(cases) FILTER (age_band IN ('15-19', '20-24', '25-49')), 0)::BIGINT
           AS productive_cases,
       IF(total_cases = 0, 0, productive_cases / total_cases * 100) AS pct, pct > 50 AS is_majority
FROM selectable_reports GROUP BY year, region
