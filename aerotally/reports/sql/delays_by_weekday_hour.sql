WITH timed AS (
    SELECT *, try(make_date(year, month, day)) + to_hours(scheduled_departure // 100)
              + to_minutes(scheduled_departure % 100) AS instant
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND instant IS NOT NULL
      AND scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
)
SELECT origin_airport, isodow(instant)::INT AS weekday, hour(instant)::INT AS hour_of_day,
       count(*) AS departures, count(*) FILTER (departure_delay >= 15) AS late_departures,
       avg(departure_delay) AS mean_departure_delay
FROM timed
WHERE cancelled = 0 AND origin_airport IS NOT NULL AND departure_delay IS NOT NULL
GROUP BY ALL
