-- The summary per year of each scope: 'all' regions, the 'focus' regions and each facility's id.
WITH scoped AS (
    SELECT 'all' AS scope, * FROM selectable_reports
    UNION ALL SELECT 'focus', * FROM selectable_reports WHERE region IN (FROM focus_regions)
    UNION ALL SELECT facility_id::TEXT, * FROM selectable_reports WHERE facility_id IS NOT NULL
), years AS (
    SELECT scope, year, sum(cases)::BIGINT AS whole, count(DISTINCT region) AS n_regions
    FROM scoped GROUP BY ALL
), ages AS (
    SELECT scope, year, age_band AS top_age_band, sum(cases)::BIGINT AS top_age_total
    FROM scoped WHERE cases IS NOT NULL GROUP BY scope, year, age_rank, age_band
    QUALIFY row_number() OVER (
        PARTITION BY scope, year ORDER BY top_age_total DESC, age_rank, age_band) = 1
), sexes AS (
    SELECT scope, year, sex AS top_sex, sum(cases)::BIGINT AS top_sex_total
    FROM scoped WHERE cases IS NOT NULL GROUP BY scope, year, sex
    QUALIFY row_number() OVER (PARTITION BY scope, year ORDER BY top_sex_total DESC, sex) = 1
)
SELECT scope, year, coalesce(whole, 0) AS total_cases, n_regions,
       top_age_band, top_age_total, IF(whole = 0, 0, top_age_total / whole * 100) AS top_age_pct,
       top_sex, top_sex_total, IF(whole = 0, 0, top_sex_total / whole * 100) AS top_sex_pct,
       lag(year) OVER in_time AS prev_year, lag(whole) OVER in_time AS prev_total,
       (whole - prev_total) / nullif(prev_total, 0) * 100 AS change_pct,
       whole IS NOT NULL AND row_number() OVER by_size = 1 AS is_peak
FROM years LEFT JOIN ages USING (scope, year) LEFT JOIN sexes USING (scope, year)
WINDOW in_time AS (PARTITION BY scope ORDER BY year),
       by_size AS (PARTITION BY scope ORDER BY whole DESC, year)
