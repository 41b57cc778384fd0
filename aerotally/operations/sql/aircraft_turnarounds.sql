WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), legs AS (
    SELECT DISTINCT tail_number, instant + to_minutes(departure_delay) AS departed_at,
           origin_airport, destination_airport, elapsed_time
    FROM timed
    WHERE cancelled = 0 AND tail_number IS NOT NULL AND departed_at IS NOT NULL
      AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND elapsed_time IS NOT NULL
)
SELECT tail_number, row_number() OVER rotation AS leg_no, departed_at, origin_airport,
       lag(destination_airport) OVER rotation AS previous_destination,
       date_diff('minute', lag(departed_at + to_minutes(elapsed_time)) OVER rotation, departed_at)
           AS ground_minutes,
       previous_destination = origin_airport AS continuous
FROM legs
WINDOW rotation AS (
    PARTITION BY tail_number
    ORDER BY departed_at, origin_airport, destination_airport, elapsed_time)
QUALIFY leg_no > 1
