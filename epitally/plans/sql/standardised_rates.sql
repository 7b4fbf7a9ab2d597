WITH strata AS (
    SELECT region, year, age_band, sex, residents, coalesce(sum(cases), 0) AS cases
    FROM (SELECT *, estimate_year AS year FROM region_population WHERE residents > 0)
    LEFT JOIN clean_reports USING (region, year, age_band, sex)
    GROUP BY ALL
), weights AS (
    SELECT age_band, sex, sum(residents) AS weight FROM strata GROUP BY ALL
), pooled AS (
    SELECT year, age_band, sex, sum(cases) / sum(residents) AS rate FROM strata GROUP BY ALL
)
SELECT region, year, sum(cases)::BIGINT AS observed,
       sum(cases / residents * 100000 * weight) / sum(weight) AS adjusted_rate,
       sum(residents * rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM strata JOIN weights USING (age_band, sex) JOIN pooled USING (year, age_band, sex)
GROUP BY region, year
