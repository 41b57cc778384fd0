SELECT year, month, day, airline, flight_number, origin_airport, departure_delay, arrival_delay,
       departure_delay::BIGINT - arrival_delay AS minutes_made_up
FROM flights
