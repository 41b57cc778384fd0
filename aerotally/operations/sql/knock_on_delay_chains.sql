WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), legs AS (
    SELECT tail_number, instant, max(arrival_delay) AS delay,
           max(late_aircraft_delay) AS inherited, min(origin_airport) AS origin
    FROM timed
    WHERE cancelled = 0 AND tail_number IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, coalesce(inherited > 0 AND lag(delay) OVER rotation > 0
                       AND instant <= lag(instant) OVER rotation + INTERVAL 24 HOUR,
                       false) AS continues
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_number ORDER BY instant)
), chained AS (
    SELECT *, max(IF(continues, NULL, instant)) OVER (PARTITION BY tail_number ORDER BY instant)
              AS started_at
    FROM linked
)
SELECT tail_number, started_at, min(origin) FILTER (NOT continues) AS origin_airport,
       min(delay) FILTER (NOT continues) AS first_arrival_delay, count(*) AS legs,
       (sum(inherited) FILTER (continues))::BIGINT AS passed_on_minutes
FROM chained
GROUP BY ALL
HAVING count(*) > 1
