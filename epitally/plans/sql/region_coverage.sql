WITH official AS (SELECT * FROM clean_reports JOIN region_register USING (region))
SELECT year, age_band, len(names) AS n_regions,
       CASE WHEN n_regions = (SELECT count(DISTINCT region) FROM official) THEN 'All regions'
            WHEN n_regions <= 3 THEN array_to_string(names, ', ')
            ELSE array_to_string(names[:3], ', ') || ' and ' || (n_regions - 3) || ' others'
       END AS caption
FROM (SELECT year, age_band, list_sort(list(DISTINCT region)) AS names FROM official GROUP BY ALL)
