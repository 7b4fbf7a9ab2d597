SELECT region, row_number() OVER (ORDER BY region NULLS FIRST)::INT AS position
FROM clean_reports GROUP BY region
