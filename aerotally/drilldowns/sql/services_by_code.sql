SELECT airline, origin_airport, destination_airport FROM flights GROUP BY ALL
