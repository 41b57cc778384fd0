WITH paired AS (
    SELECT c.airline, p.airport, f.month, CASE WHEN cancelled = 1 THEN 1 END AS cancellation
    FROM flights f
    JOIN airlines c ON c.iata_code = f.airline
    JOIN airports p ON p.iata_code = f.origin_airport
)
SELECT 'month' AS grain, airline, airport, month,
       count(*) AS number_of_flights, count(cancellation) AS cancelled_flights
FROM paired GROUP BY airline, airport, month
UNION ALL
SELECT 'airport', airline, airport, NULL, count(*), count(cancellation)
FROM paired GROUP BY airline, airport
UNION ALL
SELECT 'airline', airline, NULL, NULL, count(*), count(cancellation) FROM paired GROUP BY airline
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), count(cancellation) FROM paired HAVING count(*) > 0
