SELECT c.airline, year, month, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (diverted = 1) AS diverted_flights,
       count(arrival_delay) FILTER (cancelled = 0) AS arrivals,
       avg((arrival_delay >= 15)::INT) FILTER (cancelled = 0) AS late_share,
       avg(arrival_delay) FILTER (cancelled = 0) AS mean_arrival_delay,
       count(DISTINCT origin_airport) AS origins_served
FROM flights f JOIN airlines c ON c.iata_code = f.airline
GROUP BY ALL
