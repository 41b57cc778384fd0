SELECT year, month, day, f.airline AS airline_code, c.airline AS airline_name, flight_number,
       origin_airport, p.airport AS origin_name, destination_airport, cancelled, departure_delay,
       arrival_delay
FROM flights f
JOIN airlines c ON c.iata_code = f.airline
JOIN airports p ON p.iata_code = f.origin_airport
