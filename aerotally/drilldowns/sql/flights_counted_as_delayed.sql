SELECT year, month, day, airline, flight_number, origin_airport
FROM flights
WHERE (late_aircraft_delay IS DISTINCT FROM 0
       OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                      airline_delay, weather_delay]) > 0)
