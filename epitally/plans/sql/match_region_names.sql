-- DuckDB's levenshtein counts bytes, so each pair's other characters are first given one-byte
-- stand-ins: lower-case letters, which tidied names don't have.
WITH spellings AS (
    SELECT region AS raw_name, count(*) AS n_rows, coalesce(sum(cases), 0)::BIGINT AS total_cases
    FROM clean_reports WHERE region IS NOT NULL GROUP BY ALL
), tidied AS (
    SELECT name, regexp_replace(
        trim(regexp_replace(upper(name), '[ \t\x{A0}]+', ' ', 'g'), ' '), '^KAB\.', 'KABUPATEN'
    ) AS tidy
    FROM (SELECT raw_name AS name FROM spellings UNION SELECT region FROM region_register)
), distances AS (
    SELECT a.name AS raw_name, b.name AS region,
           coalesce(array_to_string(list_distinct(
               regexp_extract_all(a.tidy || b.tidy, '[^[:ascii:]]')), ''), '') AS wide,
           levenshtein(translate(a.tidy, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(b.tidy, wide, 'abcdefghijklmnopqrstuvwxyz')) AS distance
    FROM tidied a JOIN tidied b ON abs(length(a.tidy) - length(b.tidy)) <= 2
    WHERE b.name IN (SELECT region FROM region_register)
), nearest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY raw_name)
)
SELECT raw_name, ['unmatched', 'matched', 'ambiguous'][least(count(region), 2) + 1] AS status,
       IF(count(region) = 1, min(region), NULL) AS region, min(distance)::INT AS distance,
       n_rows, total_cases
FROM spellings LEFT JOIN nearest USING (raw_name)
GROUP BY raw_name, n_rows, total_cases
