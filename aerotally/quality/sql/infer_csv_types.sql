WITH parsed AS (
    SELECT *, line_no = min(line_no) OVER file AS is_header,
           arg_min(line_text, line_no) OVER file AS header,
           string_split(lower(header), ',') AS names,
           len(regexp_extract_all(replace(line_text, '\"', ''), '"')) % 2 = 0 AS quotes_closed,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '\"', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '("(?:\\.|[^"\\])*"|[^,]*),', 1)]
               AS fields
    FROM inbox_csv
    WINDOW file AS (PARTITION BY file_name)
), cells AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_position,
           unnest(names) AS column_name,
           nullif(unnest(IF(NOT is_header AND quotes_closed AND len(fields) = len(names),
                            fields, [])), '') AS x
    FROM parsed
)
SELECT file_name, column_position, column_name,
       CASE count(x)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(x AS INT)) FILTER (x ~ '^[+-]?[0-9]+$') THEN 'int'
           WHEN count(try_cast(x AS BIGINT)) FILTER (x ~ '^[+-]?[0-9]+$') THEN 'bigint'
           WHEN count(x) FILTER (x ~ '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN 'double'
           WHEN count(x) FILTER (strftime(try_cast(x AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = x)
               THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(x) AS non_empty
FROM cells
GROUP BY file_name, column_position, column_name
