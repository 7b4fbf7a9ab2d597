SELECT year, region, sex, total,
       coalesce(total / nullif(sum(total) OVER w, 0) * 100, total * 0) AS pct
FROM (SELECT year, region, sex, sum(cases)::BIGINT AS total FROM selectable_reports GROUP BY ALL)
WINDOW w AS (PARTITION BY year, region)
