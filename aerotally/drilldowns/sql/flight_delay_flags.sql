-- list_has_all skips nulls, so with [0] it tests that every delay is null or 0.
SELECT year, month, day, airline, flight_number, origin_airport,
       list_has_all([0], [arrival_delay, departure_delay, air_system_delay, security_delay,
                          airline_delay, late_aircraft_delay, weather_delay]) AS on_time,
       (late_aircraft_delay IS DISTINCT FROM 0
        OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                       airline_delay, weather_delay]) > 0) AS counts_as_delay,
       coalesce(list_max([arrival_delay, departure_delay, air_system_delay, security_delay,
                          airline_delay, late_aircraft_delay, weather_delay]) > 0, false) AS late,
       concat_ws(';',
           CASE WHEN arrival_delay IS NOT NULL THEN 'ARRIVAL_DELAY' END,
           CASE WHEN departure_delay IS NOT NULL THEN 'DEPARTURE_DELAY' END,
           CASE WHEN air_system_delay IS NOT NULL THEN 'AIR_SYSTEM_DELAY' END,
           CASE WHEN security_delay IS NOT NULL THEN 'SECURITY_DELAY' END,
           CASE WHEN airline_delay IS NOT NULL THEN 'AIRLINE_DELAY' END,
           CASE WHEN late_aircraft_delay IS NOT NULL THEN 'LATE_AIRCRAFT_DELAY' END,
           CASE WHEN weather_delay IS NOT NULL THEN 'WEATHER_DELAY' END) AS recorded_delays
FROM flights
