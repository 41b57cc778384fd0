SELECT c.airline, p.state, count(*) AS number_of_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights
FROM flights f
JOIN airlines c ON c.iata_code = f.airline
JOIN airports p ON p.iata_code = f.origin_airport
GROUP BY ALL
