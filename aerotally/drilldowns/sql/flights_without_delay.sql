-- list_has_all skips nulls, so with [0] it tests that every delay is null or 0.
SELECT year, month, day, airline, flight_number, origin_airport, cancelled
FROM flights
WHERE list_has_all([0], [arrival_delay, departure_delay, air_system_delay, security_delay,
                         airline_delay, late_aircraft_delay, weather_delay])
