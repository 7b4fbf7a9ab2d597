SELECT * EXCLUDE (scope, prev_year, prev_total, change_pct, is_peak)
FROM yearly_summaries WHERE scope = 'focus' AND year = 2022
