SELECT year, month, day, airline, flight_number, origin_airport,
       reported_at, arrival_delay, departure_delay, cancelled, count(*) OVER flight AS records
FROM flights
WINDOW flight AS (PARTITION BY year, month, day, airline, flight_number, origin_airport)
QUALIFY row_number() OVER (
    flight ORDER BY reported_at DESC NULLS LAST, arrival_delay DESC NULLS LAST,
                    departure_delay DESC NULLS LAST, cancelled DESC NULLS LAST) = 1
