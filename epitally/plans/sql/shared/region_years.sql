SELECT region, estimate_year AS year, sum(residents)::BIGINT AS residents
FROM region_population GROUP BY ALL
