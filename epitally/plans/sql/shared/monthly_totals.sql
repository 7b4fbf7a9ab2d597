SELECT region, month_no, month_start, coalesce(sum(cases), 0)::BIGINT AS total
FROM (SELECT region, unnest(range(60)) AS month_no FROM region_register)
JOIN study_months USING (month_no)
LEFT JOIN dated_reports USING (region, month_no, month_start)
GROUP BY ALL
