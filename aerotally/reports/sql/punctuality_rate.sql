SELECT c.airline, count(*) AS operated_flights,
       count(*) FILTER (arrival_delay <= 0) AS punctual_flights,
       punctual_flights / operated_flights * 100 AS punctual_percentage
FROM flights f JOIN airlines c ON c.iata_code = f.airline
WHERE year = 2015 AND cancelled = 0
GROUP BY c.airline
