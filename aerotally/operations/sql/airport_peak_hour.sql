WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
), loads AS (
    SELECT origin_airport, instant, count(*) OVER (
        PARTITION BY origin_airport ORDER BY instant
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS departures
    FROM timed
    WHERE origin_airport IS NOT NULL
)
SELECT origin_airport, year(instant)::INT AS year, month(instant)::INT AS month,
       first(instant ORDER BY departures DESC, instant) AS peak_start,
       max(departures) AS peak_departures
FROM loads
GROUP BY ALL
