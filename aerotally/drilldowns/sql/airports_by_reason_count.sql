SELECT reasons, count(*) AS airports
FROM (
    SELECT list_count([
        max(arrival_delay),
        max(departure_delay),
        max(air_system_delay),
        max(security_delay),
        max(airline_delay),
        max(late_aircraft_delay),
        max(weather_delay)])::INT AS reasons
    FROM flights f JOIN airports p ON p.iata_code = f.origin_airport
    WHERE (late_aircraft_delay IS DISTINCT FROM 0
           OR list_count([arrival_delay, departure_delay, air_system_delay, security_delay,
                          airline_delay, weather_delay]) > 0)
    GROUP BY airport
)
GROUP BY reasons
