SELECT report_id, facility_id, nama_kabupaten_kota AS region, kelompok_umur AS age_band,
       jenis_kelamin AS sex, jumlah_kasus AS cases, tahun AS year, report_month, submitted_at, note
FROM case_reports
