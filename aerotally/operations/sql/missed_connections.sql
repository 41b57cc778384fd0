WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), usable AS (
    SELECT * FROM timed
    WHERE cancelled = 0 AND scheduled_time > 0
      AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND arrival_delay IS NOT NULL AND departure_delay IS NOT NULL
), pairs AS (
    SELECT b.origin_airport AS airport_code, b.airline,
           date_diff('minute', a.instant, b.instant) - a.scheduled_time AS gap,
           gap + b.departure_delay - a.arrival_delay AS real_gap
    FROM usable a
    JOIN usable b ON a.airline = b.airline AND a.destination_airport = b.origin_airport
)
SELECT airport_code, airline, count(*) AS connections, count(*) FILTER (real_gap < 30) AS missed,
       missed / connections AS missed_share
FROM pairs
WHERE gap BETWEEN 45 AND 180
GROUP BY airport_code, airline
