SELECT airport,
       concat_ws(';',
           CASE WHEN arrival_delay IS NOT NULL THEN 'ARRIVAL_DELAY' END,
           CASE WHEN departure_delay IS NOT NULL THEN 'DEPARTURE_DELAY' END,
           CASE WHEN air_system_delay IS NOT NULL THEN 'AIR_SYSTEM_DELAY' END,
           CASE WHEN security_delay IS NOT NULL THEN 'SECURITY_DELAY' END,
           CASE WHEN airline_delay IS NOT NULL THEN 'AIRLINE_DELAY' END,
           CASE WHEN late_aircraft_delay IS NOT NULL THEN 'LATE_AIRCRAFT_DELAY' END,
           CASE WHEN weather_delay IS NOT NULL THEN 'WEATHER_DELAY' END) AS delay_pattern,
       count(*) AS flights,
       sum(count(*)) OVER (PARTITION BY airport)::BIGINT AS airport_flights
FROM flights f JOIN airports p ON p.iata_code = f.origin_airport
WHERE (late_aircraft_delay IS DISTINCT FROM 0
       OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, weather_delay]) > 0)
GROUP BY airport, delay_pattern
