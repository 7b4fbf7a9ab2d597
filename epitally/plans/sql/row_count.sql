SELECT year, count(*) AS n_rows, count(*) = 0 AS is_empty FROM selectable_reports GROUP BY ALL
