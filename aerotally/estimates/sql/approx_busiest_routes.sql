WITH routed AS (
    SELECT *, least(origin_airport, destination_airport) AS route_low,
              greatest(origin_airport, destination_airport) AS route_high
    FROM flights
    WHERE origin_airport <> destination_airport
)
SELECT route_low, route_high, count(*) AS flights, sum(count(*)) OVER ()::BIGINT AS all_flights
FROM routed
GROUP BY route_low, route_high
QUALIFY 500 * count(*) >= all_flights
