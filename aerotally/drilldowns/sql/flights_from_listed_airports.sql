SELECT year, month, day, airline, flight_number, origin_airport, p.airport AS origin_name
FROM flights f JOIN airports p ON p.iata_code = f.origin_airport
