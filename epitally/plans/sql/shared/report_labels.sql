SELECT raw_label, coalesce(band, trim(raw_label, ' ')) AS age_band, rule_no, age_rank
FROM (SELECT DISTINCT kelompok_umur AS raw_label FROM case_reports)
LEFT JOIN age_rules ON regexp_matches(trim(raw_label, ' '), pattern)
QUALIFY row_number() OVER (PARTITION BY raw_label ORDER BY rule_no) = 1
