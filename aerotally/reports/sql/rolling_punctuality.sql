WITH dated AS (
    SELECT *, try(make_date(year, month, day)) AS flight_date
    FROM flights
    WHERE year BETWEEN 1 AND 9999 AND flight_date IS NOT NULL
), operated AS (
    SELECT airline, flight_date, arrival_delay FROM dated WHERE cancelled = 0
)
SELECT d.airline, d.flight_date,
       count(*) FILTER (f.flight_date = d.flight_date) AS operated_flights,
       count(*) AS operated_28d,
       count(*) FILTER (arrival_delay <= 0) AS punctual_28d,
       punctual_28d / operated_28d * 100 AS punctual_percentage_28d
FROM (SELECT DISTINCT airline, flight_date FROM operated) d
JOIN operated f ON f.airline = d.airline AND d.flight_date - f.flight_date BETWEEN 0 AND 27
GROUP BY d.airline, d.flight_date
