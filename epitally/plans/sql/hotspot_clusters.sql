WITH RECURSIVE hot AS (
    SELECT year, report_month, region, coalesce(sum(cases), 0) AS total
    FROM (SELECT *, unnest(range(1, 13))::INT AS report_month FROM region_years WHERE residents > 0)
    LEFT JOIN clean_reports USING (region, year, report_month)
    GROUP BY year, report_month, region, residents
    WINDOW w AS (PARTITION BY year, report_month)
    QUALIFY total > 0 AND 4 * total * sum(residents) OVER w > 5 * residents * sum(total) OVER w
), links(origin, region) AS (
    SELECT region, neighbour FROM region_borders UNION SELECT neighbour, region FROM region_borders
), reached(year, report_month, start, origin, total) AS (
    SELECT year, report_month, region, region, total FROM hot
    UNION
    SELECT year, report_month, start, region, hot.total
    FROM reached JOIN links USING (origin) JOIN hot USING (year, report_month, region)
)
SELECT year, report_month, start AS region, max(total) FILTER (origin = start)::BIGINT AS cases,
       min(origin) AS cluster_name, count(*) AS cluster_regions, sum(total)::BIGINT AS cluster_cases
FROM reached GROUP BY ALL
