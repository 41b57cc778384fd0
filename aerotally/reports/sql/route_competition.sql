WITH routed AS (
    SELECT *, least(origin_airport, destination_airport) AS route_low,
              greatest(origin_airport, destination_airport) AS route_high
    FROM flights
    WHERE origin_airport <> destination_airport
), shares AS (
    SELECT route_low, route_high, year, airline, count(*) AS own,
           count(*) / sum(count(*)) OVER (PARTITION BY route_low, route_high, year) AS fraction
    FROM routed
    WHERE airline IS NOT NULL AND year IS NOT NULL
    GROUP BY route_low, route_high, year, airline
)
SELECT route_low, route_high, year, sum(own)::BIGINT AS flights, count(*) AS carriers,
       first(airline ORDER BY own DESC, airline) AS leader, max(fraction) AS leader_share,
       sum(fraction * fraction) AS concentration
FROM shares
GROUP BY ALL
