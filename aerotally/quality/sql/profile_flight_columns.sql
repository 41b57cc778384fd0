WITH profiles AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': min(COLUMNS(*))::VARCHAR,
        'max_value': max(COLUMNS(*))::VARCHAR
    }
    FROM flights
)
SELECT column_name, p.row_count, p.null_count, p.distinct_count,
       IF(column_name = 'reported_at', p.min_value[:19], p.min_value) AS min_value,
       IF(column_name = 'reported_at', p.max_value[:19], p.max_value) AS max_value
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE p)
