WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
)
SELECT c.airline, c.flight_number, c.origin_airport, c.destination_airport,
       c.instant AS scheduled_at, n.instant AS next_scheduled_at, n.airline AS next_airline,
       date_diff('minute', c.instant, n.instant) AS wait_minutes
FROM timed c
LEFT JOIN LATERAL (
    SELECT o.instant, o.airline
    FROM timed o
    WHERE o.cancelled = 0 AND o.origin_airport = c.origin_airport
      AND o.destination_airport = c.destination_airport
      AND o.instant > c.instant AND o.instant <= c.instant + INTERVAL 48 HOUR
    ORDER BY o.instant, o.airline NULLS LAST
    LIMIT 1
) n ON true
WHERE c.cancelled = 1 AND c.origin_airport IS NOT NULL AND c.destination_airport IS NOT NULL
