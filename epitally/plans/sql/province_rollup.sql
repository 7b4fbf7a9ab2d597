WITH regions AS (
    SELECT year, coalesce(province, 'UNMATCHED') AS province, region, coalesce(sum(cases), 0) AS own
    FROM selectable_reports LEFT JOIN region_register USING (region) GROUP BY ALL
), provinces AS (
    SELECT year, province, sum(own) AS own FROM regions GROUP BY ALL
), years AS (
    SELECT year, sum(own) AS own FROM regions GROUP BY ALL
), lines(year, tier, province, region, own, parent) AS (
    SELECT year, 'region', province, region, regions.own, provinces.own
    FROM regions JOIN provinces USING (year, province)
    UNION ALL SELECT year, 'province', province, NULL, provinces.own, years.own
    FROM provinces JOIN years USING (year)
    UNION ALL SELECT year, 'all', NULL, NULL, own, NULL FROM years
)
SELECT year, tier, province, region, own::BIGINT AS total_cases,
       IF(parent = 0, 0, own / parent * 100) AS pct_of_parent
FROM lines
