-- Clean reports as they come back from CSV, which cannot tell the empty string from null.
SELECT * EXCLUDE (age_rank) REPLACE (
    nullif(region, '') AS region,
    nullif(age_band, '') AS age_band,
    nullif(sex, '') AS sex,
    nullif(note, '') AS note
), region IS NOT NULL AS has_region
FROM clean_reports
