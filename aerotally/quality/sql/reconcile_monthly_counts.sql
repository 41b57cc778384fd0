WITH matches AS (
    SELECT year, month,
           (SELECT count(*) FROM airlines WHERE iata_code = f.airline) AS carriers,
           (SELECT count(*) FROM airports WHERE iata_code = f.origin_airport) AS origins
    FROM flights f
)
SELECT year, month, count(*) AS delivered,
       count(*) FILTER (carriers = 0) AS without_airline,
       count(*) FILTER (carriers > 0 AND origins = 0) AS without_airport,
       sum(carriers * origins)::BIGINT - count(*) FILTER (carriers * origins > 0) AS counted_again,
       delivered - without_airline - without_airport + counted_again AS reported
FROM matches
GROUP BY year, month
