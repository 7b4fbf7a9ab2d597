SELECT age_band, year, sum(cases)::BIGINT AS total
FROM clean_reports WHERE region IN (FROM focus_regions) GROUP BY ALL
