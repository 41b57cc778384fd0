SELECT airport, upper(measure) AS delay_reason, count(*) AS flights,
       sum(minutes)::BIGINT AS delay_minutes
FROM (
    UNPIVOT flights
    ON arrival_delay, departure_delay, air_system_delay, security_delay, airline_delay,
       late_aircraft_delay, weather_delay
    INTO NAME measure VALUE minutes
) f
JOIN airports p ON p.iata_code = f.origin_airport
WHERE minutes > 0
GROUP BY ALL
