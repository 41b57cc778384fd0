WITH dated AS (
    SELECT *, try(make_date(year, month, day)) AS flight_date
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND flight_date IS NOT NULL
), bad_days AS (
    SELECT origin_airport, flight_date, count(*) AS departures,
           count(*) FILTER (cancelled = 1 OR departure_delay >= 15) AS disrupted
    FROM dated
    WHERE origin_airport IS NOT NULL
    GROUP BY ALL
    HAVING 3 * disrupted >= departures
), starts AS (
    SELECT origin_airport, flight_date FROM bad_days
    EXCEPT
    SELECT origin_airport, flight_date + 1 FROM bad_days
)
SELECT d.origin_airport, s.flight_date AS first_day, max(d.flight_date) AS last_day,
       count(*)::INT AS spell_days, sum(departures)::BIGINT AS flights,
       sum(disrupted)::BIGINT AS disrupted_flights
FROM bad_days d
ASOF JOIN starts s ON s.origin_airport = d.origin_airport AND d.flight_date >= s.flight_date
GROUP BY ALL
HAVING count(*) >= 2
