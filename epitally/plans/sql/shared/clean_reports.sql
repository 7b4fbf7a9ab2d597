SELECT report_id, facility_id, nama_kabupaten_kota AS region, age_band, jenis_kelamin AS sex,
       jumlah_kasus AS cases, tahun AS year, report_month, submitted_at, note, age_rank
FROM case_reports LEFT JOIN report_labels ON raw_label = kelompok_umur
