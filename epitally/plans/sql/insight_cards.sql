WITH chosen AS (
    SELECT * FROM yearly_summaries WHERE scope = 'focus' AND year = 2022
), cards(card, label, total, pct, previous) AS (
    SELECT 'dominant_age', top_age_band, top_age_total, top_age_pct, NULL FROM chosen
    UNION ALL SELECT 'dominant_sex', top_sex, top_sex_total, top_sex_pct, NULL FROM chosen
    UNION ALL SELECT 'peak_year', p.year::TEXT, p.total_cases, p.change_pct, p.prev_total
    FROM chosen LEFT JOIN yearly_summaries p ON p.scope = chosen.scope AND p.is_peak
)
SELECT card, label, total, pct,
       CASE WHEN total IS NULL THEN 'no data'
            WHEN card != 'peak_year' THEN format('{:,} cases ({:.1f}% of total)', total, pct)
            WHEN pct IS NULL THEN format('{:,} cases — no previous data', total)
            ELSE format('{:,} cases — {:.1f}% up from {:,}', total, pct, previous)
       END AS detail
FROM cards
