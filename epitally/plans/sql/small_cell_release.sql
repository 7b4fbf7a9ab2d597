WITH grid AS (
    SELECT *, unnest(['LAKI-LAKI', 'PEREMPUAN']) AS sex FROM (
        SELECT *, unnest((SELECT list(band) FROM age_rules)) AS age_band FROM (
            SELECT unnest(range(2019, 2024))::INT AS year, region FROM region_register))
), sums AS (
    SELECT year, region, age_band, sex, coalesce(sum(cases), 0)::BIGINT AS total
    FROM grid LEFT JOIN clean_reports USING (year, region, age_band, sex) GROUP BY ALL
)
SELECT * EXCLUDE (total), IF(total BETWEEN 1 AND 4, NULL, total) AS cases,
       total BETWEEN 1 AND 4 AS is_suppressed
FROM sums
