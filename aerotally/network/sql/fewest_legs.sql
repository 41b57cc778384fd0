WITH RECURSIVE links AS (
    SELECT origin_airport, destination_airport, min(distance)::BIGINT AS miles
    FROM flights
    WHERE cancelled = 0 AND origin_airport <> destination_airport AND distance > 0
    GROUP BY ALL
), trips (origin_airport, destination_airport, legs, miles)
USING KEY (origin_airport, destination_airport) AS (
    SELECT origin_airport, destination_airport, 1, miles FROM links
    UNION ALL
    SELECT t.origin_airport, l.destination_airport, min(t.legs + 1), min(t.miles + l.miles)
    FROM trips t JOIN links l ON l.origin_airport = t.destination_airport
    WHERE t.origin_airport <> l.destination_airport AND NOT EXISTS (
        SELECT 1 FROM recurring.trips known
        WHERE known.origin_airport = t.origin_airport
          AND known.destination_airport = l.destination_airport)
    GROUP BY t.origin_airport, l.destination_airport
)
SELECT * FROM trips
