WITH paired AS (
    SELECT airport, cancelled, cancellation_reason,
           count(*) OVER (PARTITION BY airport) AS all_flights,
           count(*) FILTER (cancelled = 1) OVER (PARTITION BY airport) AS all_cancellations
    FROM flights f JOIN airports p ON p.iata_code = f.origin_airport
)
SELECT airport, cancellation_reason, count(*) AS cancellations,
       count(*) / max(all_cancellations) AS share_of_cancellations,
       count(*) / max(all_flights) AS share_of_flights
FROM paired
WHERE cancelled = 1
GROUP BY ALL
