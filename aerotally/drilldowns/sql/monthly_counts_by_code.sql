SELECT airline, origin_airport, month, count(*) AS flights FROM flights GROUP BY ALL
