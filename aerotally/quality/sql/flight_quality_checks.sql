WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (year IS NULL OR month IS NULL OR day IS NULL OR airline IS NULL
                            OR flight_number IS NULL OR origin_airport IS NULL) AS missing_key,
           count(*) FILTER (list_count([year, month, day]) = 3 AND (
               year NOT BETWEEN 1 AND 9999 OR try(make_date(year, month, day)) IS NULL)) AS bad_date,
           count(*) FILTER (scheduled_departure < 0 OR scheduled_departure > 2400
                            OR scheduled_departure % 100 >= 60) AS bad_clock,
           count(*) FILTER (origin_airport = destination_airport) AS same_endpoints,
           count(*) FILTER (coalesce(cancelled, -1) NOT IN (0, 1)) AS bad_flag,
           count(*) FILTER (cancelled = 1 AND cancellation_reason IS NULL) AS missing_reason,
           count(cancellation_reason) FILTER (cancelled = 0) AS stray_reason,
           count(arrival_delay) FILTER (cancelled = 1) AS cancelled_but_arrived,
           count(*) FILTER (arrival_delay >= 15 AND arrival_delay <> list_sum([
               0, air_system_delay, security_delay, airline_delay, late_aircraft_delay,
               weather_delay])) AS cause_mismatch
    FROM flights
)
SELECT rule_name, failed_rows, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows)
