SELECT year, month, day, airline, flight_number, origin_airport FROM flights WHERE cancelled = 0
