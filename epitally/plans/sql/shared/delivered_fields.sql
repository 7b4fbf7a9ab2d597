SELECT *, list_transform(
    regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
) AS fields
FROM (
    SELECT *, IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM csv_lines
)
WHERE text != ''
