SELECT correction_id, report_id, is_delete, corrected_at, tahun AS year,
       nama_kabupaten_kota AS region, coalesce(band, trim(kelompok_umur, ' ')) AS age_band,
       jenis_kelamin AS sex, jumlah_kasus AS cases
FROM case_corrections LEFT JOIN age_rules ON regexp_matches(trim(kelompok_umur, ' '), pattern)
QUALIFY row_number() OVER (PARTITION BY correction_id ORDER BY rule_no) = 1
