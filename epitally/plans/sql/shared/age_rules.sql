-- The age label repairs in their order, with each official band's rank by age.
SELECT * FROM (VALUES
    (1, '>=50|≥50|â‰¥50', '≥50', 6),
    (2, '0.?4', '0-4', 1),
    (3, '5.?14|14-May', '5-14', 2),
    (4, '15.?19', '15-19', 3),
    (5, '20.?24', '20-24', 4),
    (6, '25.?49', '25-49', 5)
) rules(rule_no, pattern, band, age_rank)
