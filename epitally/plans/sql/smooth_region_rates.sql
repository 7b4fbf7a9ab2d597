-- Borrows again and again until no rate of a year moves any more.
WITH RECURSIVE rates AS (
    SELECT year, region, residents / (residents + 1000000) AS weight,
           coalesce(sum(cases) FILTER (cases > 0), 0) / residents * 100000 AS raw_rate
    FROM region_years LEFT JOIN clean_reports USING (region, year)
    WHERE residents > 0 GROUP BY year, region, residents
), links AS (
    SELECT region, neighbour FROM region_borders WHERE region != neighbour
    UNION SELECT neighbour, region FROM region_borders WHERE region != neighbour
), passes AS (
    SELECT 0 AS pass, *, raw_rate AS smooth_rate FROM rates
    UNION ALL
    SELECT own.pass + 1, own.year, own.region, own.weight, own.raw_rate, coalesce(
        own.weight * own.raw_rate + (1 - own.weight) * avg(other.smooth_rate), own.raw_rate
    ) AS moved
    FROM passes own
    LEFT JOIN links USING (region)
    LEFT JOIN passes other ON other.year = own.year AND other.region = neighbour
    GROUP BY own.pass, own.year, own.region, own.weight, own.raw_rate, own.smooth_rate
    QUALIFY bool_or(abs(moved - own.smooth_rate) > 1e-14 * moved) OVER (PARTITION BY own.year)
)
SELECT year, region, raw_rate, arg_max(smooth_rate, pass) AS smooth_rate FROM passes GROUP BY ALL
