SELECT file_id, line_no, CASE
    WHEN NOT has_good_header THEN 'bad_header'
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quoting'
    WHEN NOT fits_header THEN 'field_count'
    WHEN year IS NULL THEN 'bad_year'
    WHEN cases_text IS NOT NULL AND coalesce(cases, -1) < 0 THEN 'bad_cases'
    WHEN trim(coalesce(region, ''), ' ') = '' THEN 'no_region'
END AS reason, line_text
FROM delivered_cases WHERE reason IS NOT NULL
