SELECT year, month, day, airline, flight_number, origin_airport,
       row_number() OVER (
           PARTITION BY airline
           ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST,
                    flight_number NULLS FIRST, origin_airport NULLS FIRST
       ) AS record_no
FROM flights
