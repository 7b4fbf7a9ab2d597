SELECT raw_label, age_band, rule_no, count(*) AS n_rows, sum(jumlah_kasus)::BIGINT AS total
FROM case_reports LEFT JOIN report_labels ON raw_label = kelompok_umur
GROUP BY ALL
