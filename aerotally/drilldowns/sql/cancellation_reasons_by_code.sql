SELECT origin_airport,
       coalesce(string_agg(DISTINCT cancellation_reason, ';' ORDER BY cancellation_reason), '')
           AS cancellation_reasons
FROM flights
GROUP BY origin_airport
