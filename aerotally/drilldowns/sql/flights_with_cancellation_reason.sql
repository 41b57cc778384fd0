SELECT year, month, day, airline, flight_number, origin_airport, cancelled, cancellation_reason
FROM flights
WHERE cancellation_reason IS NOT NULL
