SELECT f.year, f.month, f.day, f.airline, f.flight_number, f.origin_airport,
       c.airline AS airline_name
FROM flights f JOIN airlines c ON c.iata_code = f.airline
