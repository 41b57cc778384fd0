WITH RECURSIVE dated AS (
    SELECT *, try(make_date(year, month, day)) AS flight_date
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND flight_date IS NOT NULL
), usable AS (
    SELECT flight_date, origin_airport, destination_airport,
           (scheduled_departure // 100 * 60 + scheduled_departure % 100)::BIGINT AS leaves,
           leaves + scheduled_time AS lands
    FROM dated
    WHERE cancelled = 0 AND destination_airport IS NOT NULL AND scheduled_time > 0
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), busiest AS (
    SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL
    GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1
), landings AS (
    SELECT flight_date, destination_airport AS airport_code, lands
    FROM usable JOIN busiest USING (origin_airport)
    UNION
    SELECT u.flight_date, u.destination_airport, u.lands
    FROM landings l JOIN usable u
      ON u.flight_date = l.flight_date AND u.origin_airport = l.airport_code
     AND u.leaves >= l.lands + 45
)
SELECT flight_date, airport_code, min(lands) AS arrival_minute
FROM landings
WHERE airport_code <> (SELECT origin_airport FROM busiest)
GROUP BY ALL
