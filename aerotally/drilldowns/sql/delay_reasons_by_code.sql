SELECT origin_airport,
       concat_ws(';',
           CASE WHEN count(arrival_delay) > 0 THEN 'ARRIVAL_DELAY' END,
           CASE WHEN count(departure_delay) > 0 THEN 'DEPARTURE_DELAY' END,
           CASE WHEN count(air_system_delay) > 0 THEN 'AIR_SYSTEM_DELAY' END,
           CASE WHEN count(security_delay) > 0 THEN 'SECURITY_DELAY' END,
           CASE WHEN count(airline_delay) > 0 THEN 'AIRLINE_DELAY' END,
           CASE WHEN count(late_aircraft_delay) > 0 THEN 'LATE_AIRCRAFT_DELAY' END,
           CASE WHEN count(weather_delay) > 0 THEN 'WEATHER_DELAY' END) AS delay_reasons
FROM flights
WHERE (late_aircraft_delay IS DISTINCT FROM 0
       OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, weather_delay]) > 0)
GROUP BY origin_airport
