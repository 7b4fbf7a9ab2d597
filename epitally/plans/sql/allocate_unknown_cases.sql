WITH RECURSIVE counts AS (
    SELECT year, region, IF(age_rank IS NULL, NULL, age_band) AS told_age,
           IF(sex IN ('LAKI-LAKI', 'PEREMPUAN'), sex, NULL) AS told_sex, sum(cases) AS cases
    FROM selectable_reports WHERE cases > 0 GROUP BY ALL
), cells AS (
    SELECT *, unnest(['LAKI-LAKI', 'PEREMPUAN']) AS sex
    FROM (SELECT DISTINCT year, region, unnest((SELECT list(band) FROM age_rules)) AS age_band
          FROM counts)
), passes AS (
    SELECT 0 AS pass, *, 1::DOUBLE AS estimate FROM cells
    UNION ALL
    SELECT pass + 1, year, region, age_band, sex, coalesce(sum(received), 0)
    FROM (
        SELECT p.*, cases * estimate / sum(estimate) OVER (
            PARTITION BY c.year, c.region, told_age, told_sex) AS received
        FROM passes p LEFT JOIN counts c ON c.year = p.year AND c.region = p.region
            AND coalesce(told_age = age_band, true) AND coalesce(told_sex = sex, true)
    )
    GROUP BY ALL HAVING pass + 1 <= 20
)
SELECT p.year, p.region, age_band, sex, coalesce(cases, 0)::BIGINT AS known_cases, estimate
FROM passes p LEFT JOIN counts c
ON c.year = p.year AND c.region = p.region AND told_age = age_band AND told_sex = sex
WHERE pass = 20
