WITH routed AS (
    SELECT *, least(origin_airport, destination_airport) AS route_low,
              greatest(origin_airport, destination_airport) AS route_high
    FROM flights
    WHERE origin_airport <> destination_airport
), networks AS (
    SELECT *, count(*) OVER (PARTITION BY airline) AS routes
    FROM (SELECT DISTINCT airline, route_low, route_high FROM routed)
)
SELECT a.airline AS airline_a, b.airline AS airline_b, a.routes AS routes_a, b.routes AS routes_b,
       count(*) AS shared_routes, count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM networks a JOIN networks b USING (route_low, route_high)
WHERE a.airline < b.airline
GROUP BY a.airline, b.airline, a.routes, b.routes
