SELECT airline, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       cancelled_flights / count(*) * 100 AS cancelled_percentage
FROM flights
GROUP BY airline
