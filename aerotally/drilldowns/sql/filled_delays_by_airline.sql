SELECT c.airline,
       count(arrival_delay) AS count_arrival_delay,
       count(departure_delay) AS count_departure_delay,
       count(air_system_delay) AS count_air_system_delay,
       count(security_delay) AS count_security_delay,
       count(airline_delay) AS count_airline_delay,
       count(late_aircraft_delay) AS count_late_aircraft_delay,
       count(weather_delay) AS count_weather_delay
FROM flights f JOIN airlines c ON c.iata_code = f.airline
GROUP BY ALL
