SELECT origin_airport,
       count(arrival_delay)::VARCHAR AS count_arrival_delay,
       count(departure_delay)::VARCHAR AS count_departure_delay,
       count(air_system_delay)::VARCHAR AS count_air_system_delay,
       count(security_delay)::VARCHAR AS count_security_delay,
       count(airline_delay)::VARCHAR AS count_airline_delay,
       count(late_aircraft_delay)::VARCHAR AS count_late_aircraft_delay,
       count(weather_delay)::VARCHAR AS count_weather_delay
FROM flights
GROUP BY ALL
