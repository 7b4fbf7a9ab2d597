WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS text
    FROM delivered_fields
), found AS (
    SELECT file_id, position, count(*) AS n,
           bool_and(text SIMILAR TO ' *[+-]?[0-9]+ *') AS all_digits,
           count(try_cast(text AS INT)) AS n_int, count(try_cast(text AS BIGINT)) AS n_bigint,
           bool_and(text SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AS numeric
    FROM cells WHERE line_no > 1 AND text != '' GROUP BY ALL
)
SELECT file_id, position, text AS column_name,
       CASE WHEN all_digits AND n_int = n THEN 'int'
            WHEN all_digits AND n_bigint = n THEN 'bigint'
            WHEN numeric THEN 'double'
            ELSE 'string'
       END AS data_type,
       coalesce(n, 0) AS n_values
FROM cells LEFT JOIN found USING (file_id, position) WHERE line_no = 1
