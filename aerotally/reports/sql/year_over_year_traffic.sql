SELECT *,
       (flights - flights_year_before) / nullif(flights_year_before, 0) * 100 AS growth_percentage
FROM (
    SELECT origin_airport, month, count(*) FILTER (year = 2015) AS flights,
           count(*) FILTER (year = 2014) AS flights_year_before
    FROM flights
    WHERE year IN (2014, 2015) AND month BETWEEN 1 AND 12 AND origin_airport IS NOT NULL
    GROUP BY ALL
)
