SELECT airline, flight_number, origin_airport, destination_airport, year, month,
       count(*) AS flights, count(*) FILTER (cancelled = 1 OR arrival_delay > 30) AS bad_flights,
       max(arrival_delay) AS worst_arrival_delay
FROM flights
WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  AND destination_airport IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND bad_flights > count(*) / 2
