WITH names(place, column_name) AS (
    VALUES (1, 'tahun'), (2, 'nama_kabupaten_kota'), (3, 'kelompok_umur'), (4, 'jenis_kelamin'),
           (5, 'jumlah_kasus')
), frequencies AS (
    SELECT place, value, count(*) AS n
    FROM (
        SELECT unnest(range(1, 6)) AS place, unnest([
            tahun::TEXT, nama_kabupaten_kota, kelompok_umur, jenis_kelamin, jumlah_kasus::TEXT
        ]) AS value
        FROM case_reports
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS n_blank,
       count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM names LEFT JOIN frequencies USING (place)
GROUP BY ALL
