SELECT region, year, residents, coalesce(sum(cases), 0)::BIGINT AS total_cases,
       IF(residents > 0, total_cases / residents * 100000, NULL) AS rate_per_100k
FROM region_years LEFT JOIN clean_reports USING (region, year)
GROUP BY region, year, residents
