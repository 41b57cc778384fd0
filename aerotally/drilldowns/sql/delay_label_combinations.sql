SELECT DISTINCT origin_airport,
       IF(arrival_delay IS NULL, NULL, 'ARRIVAL_DELAY') AS arrival_delay,
       IF(departure_delay IS NULL, NULL, 'DEPARTURE_DELAY') AS departure_delay,
       IF(air_system_delay IS NULL, NULL, 'AIR_SYSTEM_DELAY') AS air_system_delay,
       IF(security_delay IS NULL, NULL, 'SECURITY_DELAY') AS security_delay,
       IF(airline_delay IS NULL, NULL, 'AIRLINE_DELAY') AS airline_delay,
       IF(late_aircraft_delay IS NULL, NULL, 'LATE_AIRCRAFT_DELAY') AS late_aircraft_delay,
       IF(weather_delay IS NULL, NULL, 'WEATHER_DELAY') AS weather_delay
FROM flights
WHERE (late_aircraft_delay IS DISTINCT FROM 0
       OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, weather_delay]) > 0)
