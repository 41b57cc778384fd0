WITH routed AS (
    SELECT *, least(origin_airport, destination_airport) AS route_low,
              greatest(origin_airport, destination_airport) AS route_high
    FROM flights
    WHERE origin_airport <> destination_airport
)
SELECT airline,
       row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, route_low, route_high)::INT
           AS route_position,
       route_low, route_high, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS flight_share
FROM routed
WHERE airline IS NOT NULL
GROUP BY airline, route_low, route_high
QUALIFY route_position <= 5
