SELECT origin_airport,
       rank() OVER (PARTITION BY origin_airport ORDER BY departure_delay DESC)::INT AS delay_rank,
       year, month, day, airline, flight_number, departure_delay,
       CASE WHEN largest <= 0 THEN NULL
            WHEN air_system_delay = largest THEN 'AIR_SYSTEM_DELAY'
            WHEN security_delay = largest THEN 'SECURITY_DELAY'
            WHEN airline_delay = largest THEN 'AIRLINE_DELAY'
            WHEN late_aircraft_delay = largest THEN 'LATE_AIRCRAFT_DELAY'
            WHEN weather_delay = largest THEN 'WEATHER_DELAY'
       END AS main_cause
FROM (
    SELECT *, greatest(air_system_delay, security_delay, airline_delay, late_aircraft_delay,
                       weather_delay) AS largest
    FROM flights
)
WHERE origin_airport IS NOT NULL AND departure_delay > 0
QUALIFY delay_rank <= 10
