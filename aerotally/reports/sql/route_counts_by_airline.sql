WITH routed AS (
    SELECT *, least(origin_airport, destination_airport) AS route_low,
              greatest(origin_airport, destination_airport) AS route_high
    FROM flights
    WHERE origin_airport <> destination_airport
), served AS (
    SELECT DISTINCT c.airline, route_low, route_high
    FROM routed f JOIN airlines c ON c.iata_code = f.airline
), marked AS (
    SELECT airline, NOT EXISTS (
        SELECT 1 FROM served rival
        WHERE rival.route_low = s.route_low AND rival.route_high = s.route_high
          AND rival.airline IS DISTINCT FROM s.airline) AS alone
    FROM served s
)
SELECT airline, count(*) AS routes, count(*) FILTER (alone) AS exclusive_routes,
       rank() OVER (ORDER BY count(*) DESC)::INT AS route_rank
FROM marked
GROUP BY airline
