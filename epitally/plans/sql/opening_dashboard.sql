SELECT s.year, s.total_cases, s.n_regions, s.top_age_band, s.top_age_pct, s.top_sex, s.top_sex_pct,
       p.year AS peak_year, p.total_cases AS peak_total, p.change_pct AS peak_change_pct
FROM yearly_summaries s LEFT JOIN yearly_summaries p ON p.scope = s.scope AND p.is_peak
WHERE s.scope = 'all' AND s.year = (SELECT max(tahun) FROM case_reports)
