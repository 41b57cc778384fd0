SELECT *, rank() OVER (ORDER BY late_flights DESC)::INT AS late_rank
FROM (
    SELECT c.airline, count(*) AS flights,
           count(*) FILTER (list_max(
               [arrival_delay, departure_delay, air_system_delay, security_delay,
                airline_delay, late_aircraft_delay, weather_delay]) > 0) AS late_flights
    FROM flights f JOIN airlines c ON c.iata_code = f.airline
    GROUP BY c.airline
)
