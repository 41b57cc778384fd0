SELECT airport,
       concat_ws(';',
           'ARRIVAL_DELAY', count(arrival_delay),
           'DEPARTURE_DELAY', count(departure_delay),
           'AIR_SYSTEM_DELAY', count(air_system_delay),
           'SECURITY_DELAY', count(security_delay),
           'AIRLINE_DELAY', count(airline_delay),
           'LATE_AIRCRAFT_DELAY', count(late_aircraft_delay),
           'WEATHER_DELAY', count(weather_delay)) AS delay_reasons
FROM flights f JOIN airports p ON p.iata_code = f.origin_airport
WHERE (late_aircraft_delay IS DISTINCT FROM 0
       OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, weather_delay]) > 0)
GROUP BY airport
