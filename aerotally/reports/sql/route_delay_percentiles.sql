SELECT origin_airport, destination_airport, len(delays) AS arrivals,
       delays[(50 * arrivals + 99) // 100] AS p50,
       delays[(90 * arrivals + 99) // 100] AS p90,
       delays[(99 * arrivals + 99) // 100] AS p99,
       delays[arrivals] AS worst
FROM (
    SELECT origin_airport, destination_airport, list_sort(list(arrival_delay)) AS delays
    FROM flights
    WHERE cancelled = 0 AND arrival_delay IS NOT NULL
      AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
)
