WITH entries AS (
    (SELECT year, month, day, airline, flight_number, origin_airport, NULL::BIGINT AS revision_id,
            false AS deleted, cancelled, departure_delay, arrival_delay, reported_at
     FROM flights
     QUALIFY row_number() OVER (
         PARTITION BY year, month, day, airline, flight_number, origin_airport
         ORDER BY reported_at DESC NULLS LAST, arrival_delay DESC NULLS LAST,
                  departure_delay DESC NULLS LAST, cancelled DESC NULLS LAST) = 1)
    UNION
    SELECT year, month, day, airline, flight_number, origin_airport, revision_id,
           change_kind = 'delete' AS gone, IF(gone, NULL, cancelled),
           IF(gone, NULL, departure_delay), IF(gone, NULL, arrival_delay), reported_at
    FROM flight_revisions
),
versions AS (
    SELECT *, max(reported_at) OVER flight AS valid_from
    FROM (SELECT *, [deleted::INT, cancelled, departure_delay, arrival_delay] AS state FROM entries)
    WINDOW flight AS (PARTITION BY year, month, day, airline, flight_number, origin_airport
                      ORDER BY revision_id NULLS FIRST)
    QUALIFY state IS DISTINCT FROM lag(state) OVER flight
)
SELECT year, month, day, airline, flight_number, origin_airport,
       (row_number() OVER flight)::INT AS version_no,
       revision_id, deleted, cancelled, departure_delay, arrival_delay, valid_from,
       lead(valid_from) OVER flight AS valid_to, lead(state) OVER flight IS NULL AS is_current
FROM versions
WINDOW flight AS (PARTITION BY year, month, day, airline, flight_number, origin_airport
                  ORDER BY revision_id NULLS FIRST)
