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
), texts AS (
    SELECT *,
           fields[list_position(names, 'year')] AS year,
           fields[list_position(names, 'month')] AS month,
           fields[list_position(names, 'airline')] AS airline,
           fields[list_position(names, 'origin_airport')] AS origin_airport,
           fields[list_position(names, 'destination_airport')] AS destination_airport,
           fields[list_position(names, 'cancelled')] AS cancelled,
           fields[list_position(names, 'cancellation_reason')] AS cancellation_reason,
           fields[list_position(names, 'arrival_delay')] AS arrival_delay,
           fields[list_position(names, 'departure_delay')] AS departure_delay,
           fields[list_position(names, 'air_system_delay')] AS air_system_delay,
           fields[list_position(names, 'security_delay')] AS security_delay,
           fields[list_position(names, 'airline_delay')] AS airline_delay,
           fields[list_position(names, 'late_aircraft_delay')] AS late_aircraft_delay,
           fields[list_position(names, 'weather_delay')] AS weather_delay
    FROM parsed
    WHERE NOT is_header AND line_text <> ''
), judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(names,
            ['year', 'month', 'airline', 'origin_airport', 'destination_airport',
             'cancelled', 'cancellation_reason', 'arrival_delay', 'departure_delay',
             'air_system_delay', 'security_delay', 'airline_delay',
             'late_aircraft_delay', 'weather_delay']) THEN 'missing_column'
        WHEN line_text = header THEN 'repeated_header'
        WHEN NOT quotes_closed OR len(fields) <> len(names) THEN 'bad_shape'
        WHEN list_bool_or([
            trim(x, ' ') NOT IN ('', 'NA')
            AND (NOT regexp_full_match(x, ' *[+-]?[0-9]+(\.0)? *') OR try_cast(x AS INT) IS NULL)
            FOR x IN [year, month, cancelled] ||
                     [arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, late_aircraft_delay, weather_delay]]) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM texts
)
SELECT file_name, line_no, status,
       IF(status = 'ok', try_cast(year AS INT), NULL) AS year,
       IF(status = 'ok', try_cast(month AS INT), NULL) AS month,
       IF(status = 'ok', nullif(airline, ''), NULL) AS airline,
       IF(status = 'ok', nullif(origin_airport, ''), NULL) AS origin_airport,
       IF(status = 'ok', nullif(destination_airport, ''), NULL) AS destination_airport,
       IF(status = 'ok', try_cast(cancelled AS INT), NULL) AS cancelled,
       IF(status = 'ok', nullif(cancellation_reason, ''), NULL) AS cancellation_reason,
       IF(status = 'ok', try_cast(arrival_delay AS INT), NULL) AS arrival_delay,
       IF(status = 'ok', try_cast(departure_delay AS INT), NULL) AS departure_delay,
       IF(status = 'ok', try_cast(air_system_delay AS INT), NULL) AS air_system_delay,
       IF(status = 'ok', try_cast(security_delay AS INT), NULL) AS security_delay,
       IF(status = 'ok', try_cast(airline_delay AS INT), NULL) AS airline_delay,
       IF(status = 'ok', try_cast(late_aircraft_delay AS INT), NULL) AS late_aircraft_delay,
       IF(status = 'ok', try_cast(weather_delay AS INT), NULL) AS weather_delay
FROM judged
