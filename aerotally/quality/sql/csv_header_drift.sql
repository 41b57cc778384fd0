WITH files AS (
    SELECT file_name, string_split(lower(arg_min(line_text, line_no)), ',') AS names,
           count(*) FILTER (position > 1 AND line_text <> '') AS records
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position
        FROM inbox_csv
    )
    GROUP BY file_name
), compared AS (
    SELECT *, (SELECT names FROM files GROUP BY names
               ORDER BY count(*) DESC, min(file_name) LIMIT 1) AS usual
    FROM files
)
SELECT file_name, len(names)::INT AS columns_found, records,
       array_to_string(list_sort(list_distinct([x FOR x IN usual IF x NOT IN names])), ';')
           AS missing_columns,
       array_to_string(list_sort(list_distinct([x FOR x IN names IF x NOT IN usual])), ';')
           AS extra_columns,
       names = usual AS usual_layout,
       list_has_all(names,
           ['year', 'month', 'airline', 'origin_airport', 'destination_airport',
            'cancelled', 'cancellation_reason', 'arrival_delay', 'departure_delay',
            'air_system_delay', 'security_delay', 'airline_delay',
            'late_aircraft_delay', 'weather_delay']) AS usable
FROM compared
