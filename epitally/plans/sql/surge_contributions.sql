SELECT *, total_after - total_before AS delta,
       delta / nullif(sum(delta) OVER (PARTITION BY dimension), 0) * 100 AS pct_of_change
FROM (
    SELECT dimension, label,
           coalesce(sum(cases) FILTER (year = 2021), 0)::BIGINT AS total_before,
           coalesce(sum(cases) FILTER (year = 2022), 0)::BIGINT AS total_after
    FROM (
        SELECT year, cases, unnest(['region', 'age_band', 'sex']) AS dimension,
               unnest([region, age_band, sex]) AS label
        FROM selectable_reports WHERE year IN (2021, 2022)
    )
    GROUP BY ALL
)
