SELECT CASE WHEN destination_airport IS NOT NULL
            THEN least(origin_airport, destination_airport) END AS route_low,
       CASE WHEN destination_airport IS NOT NULL
            THEN greatest(origin_airport, destination_airport) END AS route_high,
       row_number() OVER (
           PARTITION BY route_low, route_high
           ORDER BY origin_airport NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
                    day NULLS FIRST, airline NULLS FIRST, flight_number NULLS FIRST
       ) AS route_position,
       origin_airport, destination_airport, year, month, day, airline, flight_number
FROM flights
