SELECT CASE WHEN destination_airport IS NOT NULL
            THEN least(origin_airport, destination_airport) END AS route_low,
       CASE WHEN destination_airport IS NOT NULL
            THEN greatest(origin_airport, destination_airport) END AS route_high,
       origin_airport, destination_airport, count(*) AS flights
FROM flights
GROUP BY ALL
