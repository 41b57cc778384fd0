SELECT DISTINCT ON (route_low, route_high)
       CASE WHEN destination_airport IS NOT NULL
            THEN least(origin_airport, destination_airport) END AS route_low,
       CASE WHEN destination_airport IS NOT NULL
            THEN greatest(origin_airport, destination_airport) END AS route_high,
       year, month, day, airline, flight_number, origin_airport
FROM flights
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
ORDER BY year, month, day,
         airline NULLS FIRST, flight_number NULLS FIRST, origin_airport NULLS FIRST
