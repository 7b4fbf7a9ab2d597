SELECT year, region, coalesce(sum(cases), 0)::BIGINT AS total_cases
FROM selectable_reports GROUP BY ALL
