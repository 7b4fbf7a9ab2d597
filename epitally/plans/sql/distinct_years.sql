SELECT tahun AS year, row_number() OVER (ORDER BY tahun DESC NULLS LAST)::INT AS position
FROM case_reports GROUP BY tahun
