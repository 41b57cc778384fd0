-- list_has_all skips nulls, so with [0] it tests that every delay is null or 0.
SELECT c.airline,
       count(*) FILTER (year = 2015 AND
           list_has_all([0], [arrival_delay, departure_delay, air_system_delay, security_delay,
                              airline_delay, late_aircraft_delay, weather_delay])) AS on_time,
       count(*) FILTER (cancelled = 0) AS total_flights,
       on_time / total_flights * 100 AS on_time_percentage,
       count(*) FILTER
           (late_aircraft_delay IS DISTINCT FROM 0
            OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                           airline_delay, weather_delay]) > 0) AS delays
FROM flights f JOIN airlines c ON c.iata_code = f.airline
WHERE c.airline IS NOT NULL
GROUP BY c.airline
HAVING on_time > 0 AND total_flights > 0 AND delays > 0
