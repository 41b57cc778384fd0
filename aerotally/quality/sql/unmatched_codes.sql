WITH uses AS (
    SELECT 'airline' AS column_name, f.airline AS code,
           (SELECT count(*) FROM airlines WHERE iata_code = f.airline) AS listed_rows
    FROM flights f
    UNION ALL
    SELECT 'origin_airport', origin_airport,
           (SELECT count(*) FROM airports WHERE iata_code = origin_airport)
    FROM flights
    UNION ALL
    SELECT 'destination_airport', destination_airport,
           (SELECT count(*) FROM airports WHERE iata_code = destination_airport)
    FROM flights
)
SELECT column_name, code, listed_rows, count(*) AS flights,
       CASE WHEN code IS NULL THEN 'null' WHEN listed_rows = 0 THEN 'unlisted' ELSE 'repeated' END
           AS problem
FROM uses
WHERE listed_rows <> 1
GROUP BY ALL
