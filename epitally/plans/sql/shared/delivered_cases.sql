WITH texts AS (
    SELECT file_id, line_no, line_text, has_good_header, len(fields) = len(names) AS fits_header,
           nullif(fields[list_position(names, 'tahun')], '') AS year_text,
           nullif(fields[list_position(names, 'nama_kabupaten_kota')], '') AS region,
           trim(nullif(fields[list_position(names, 'kelompok_umur')], ''), ' ') AS age_text,
           nullif(fields[list_position(names, 'jenis_kelamin')], '') AS sex,
           nullif(fields[list_position(names, 'jumlah_kasus')], '') AS cases_text
    FROM delivered_fields JOIN delivered_files USING (file_id) WHERE line_no > 1
), labels AS (
    SELECT age_text, coalesce(band, age_text) AS age_band, age_rank
    FROM (SELECT DISTINCT age_text FROM texts)
    LEFT JOIN age_rules ON regexp_matches(age_text, pattern)
    QUALIFY row_number() OVER (PARTITION BY age_text ORDER BY rule_no) = 1
)
SELECT *,
       IF(year_text SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(year_text AS INT), NULL) AS year,
       IF(cases_text SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(cases_text AS BIGINT), NULL) AS cases
FROM texts LEFT JOIN labels USING (age_text)
