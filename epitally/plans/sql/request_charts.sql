WITH cells AS (
    SELECT year, region, age_rank, age_band, sex, sum(cases) AS cases
    FROM clean_reports GROUP BY ALL
), slices AS (
    SELECT * FROM requested_regions JOIN cells USING (year, region)
), wholes AS (
    SELECT request_id, sum(cases) AS whole FROM slices GROUP BY ALL
), entries AS (
    SELECT request_id, 'age' AS figure, age_band AS label, sum(cases) AS total,
           row_number() OVER (PARTITION BY request_id ORDER BY age_rank, age_band) AS position
    FROM slices GROUP BY request_id, age_rank, age_band
    UNION ALL
    SELECT request_id, 'sex', sex, sum(cases),
           row_number() OVER (PARTITION BY request_id ORDER BY sex)
    FROM slices GROUP BY request_id, sex
    UNION ALL
    SELECT request_id, 'trend', y.year::TEXT, sum(cases),
           row_number() OVER (PARTITION BY request_id ORDER BY y.year NULLS FIRST)
    FROM requested_regions
    JOIN (SELECT year, region, sum(cases) AS cases FROM cells GROUP BY ALL) y USING (region)
    GROUP BY request_id, y.year
)
SELECT request_id, figure, position::INT AS position, label, total::BIGINT AS total,
       CASE WHEN figure != 'trend' AND total IS NOT NULL
            THEN coalesce(total / nullif(whole, 0) * 100, 0) END AS pct
FROM entries JOIN wholes USING (request_id)
