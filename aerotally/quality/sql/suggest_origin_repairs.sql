WITH usual AS (
    SELECT airline, flight_number, scheduled_departure, origin_airport AS candidate
    FROM flights SEMI JOIN airports ON iata_code = origin_airport
    GROUP BY airline, flight_number, scheduled_departure, origin_airport
    QUALIFY row_number() OVER (
        PARTITION BY airline, flight_number, scheduled_departure
        ORDER BY count(*) DESC, origin_airport) = 1
), unlisted AS (
    SELECT * FROM flights ANTI JOIN airports ON iata_code = origin_airport
    WHERE origin_airport IS NOT NULL
), elected AS (
    SELECT origin_airport AS code, candidate, count(*) AS votes
    FROM unlisted JOIN usual USING (airline, flight_number, scheduled_departure)
    GROUP BY origin_airport, candidate
    QUALIFY row_number() OVER (PARTITION BY origin_airport ORDER BY count(*) DESC, candidate) = 1
), codes AS (
    SELECT origin_airport AS code, count(*) AS flights,
           (SELECT min(iata_code) FROM airports WHERE iata_code = upper(trim(origin_airport, ' ')))
               AS respelled
    FROM unlisted
    GROUP BY origin_airport
)
SELECT code, flights, coalesce(respelled, candidate) AS suggested_code,
       CASE WHEN respelled IS NOT NULL THEN 'spelling'
            WHEN candidate IS NOT NULL THEN 'timetable' END AS evidence,
       IF(respelled IS NOT NULL, 1, coalesce(votes, 0) / flights) AS support
FROM codes LEFT JOIN elected USING (code)
