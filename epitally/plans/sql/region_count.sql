SELECT year, count(DISTINCT region) AS n_regions FROM selectable_reports GROUP BY ALL
