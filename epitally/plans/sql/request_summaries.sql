WITH cells AS (
    SELECT year, region, age_rank, age_band, sex, count(*) AS n, sum(cases) AS cases
    FROM clean_reports GROUP BY ALL
), slices AS (
    SELECT * FROM requested_regions JOIN cells USING (year, region)
), figures AS (
    SELECT request_id, sum(n) AS n, sum(cases) AS whole, count(DISTINCT region) AS regions
    FROM slices GROUP BY ALL
), ages AS (
    SELECT request_id, age_band, sum(cases) AS age_total
    FROM slices WHERE cases IS NOT NULL GROUP BY request_id, age_rank, age_band
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY age_total DESC, age_rank, age_band) = 1
), sexes AS (
    SELECT request_id, sex, sum(cases) AS sex_total
    FROM slices WHERE cases IS NOT NULL GROUP BY request_id, sex
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sex_total DESC, sex) = 1
)
SELECT request_id, year, coalesce(n, 0)::BIGINT AS n_rows,
       coalesce(whole, 0)::BIGINT AS total_cases, coalesce(regions, 0) AS n_regions,
       age_band AS top_age_band, IF(whole = 0, 0, age_total / whole * 100) AS top_age_pct,
       sex AS top_sex, IF(whole = 0, 0, sex_total / whole * 100) AS top_sex_pct
FROM dated_requests
LEFT JOIN figures USING (request_id)
LEFT JOIN ages USING (request_id)
LEFT JOIN sexes USING (request_id)
