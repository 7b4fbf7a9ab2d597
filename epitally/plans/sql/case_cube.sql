SELECT grouping(year, region, age_band, sex)::INT AS rolled_up, year, region, age_band, sex,
       count(*) AS n_rows, sum(cases)::BIGINT AS total, count(DISTINCT region) AS n_regions
FROM clean_reports WHERE region IS NOT NULL
GROUP BY CUBE (year, region, age_band, sex) HAVING count(*) > 0
