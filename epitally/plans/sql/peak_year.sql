SELECT * FROM region_changes WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total DESC, year) = 1
