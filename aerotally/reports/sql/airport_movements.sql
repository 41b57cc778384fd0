WITH codes AS (
    SELECT iata_code AS code FROM airports
    UNION SELECT origin_airport FROM flights
    UNION SELECT destination_airport FROM flights
), operated AS (
    SELECT * FROM flights WHERE cancelled = 0
)
SELECT code AS airport_code,
       EXISTS (SELECT 1 FROM airports WHERE iata_code = code) AS listed,
       (SELECT min(airport) FROM airports WHERE iata_code = code) AS airport,
       (SELECT count(*) FROM operated WHERE origin_airport = code) AS departures,
       (SELECT count(*) FROM operated WHERE destination_airport = code) AS arrivals,
       (SELECT avg(departure_delay) FROM operated WHERE origin_airport = code)
           AS mean_departure_delay,
       (SELECT avg(arrival_delay) FROM operated WHERE destination_airport = code)
           AS mean_arrival_delay
FROM codes
WHERE code IS NOT NULL
