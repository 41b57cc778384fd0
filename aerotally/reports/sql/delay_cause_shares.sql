WITH totals AS (
    SELECT airline, year, month, [
        coalesce(sum(air_system_delay) FILTER (air_system_delay > 0), 0),
        coalesce(sum(security_delay) FILTER (security_delay > 0), 0),
        coalesce(sum(airline_delay) FILTER (airline_delay > 0), 0),
        coalesce(sum(late_aircraft_delay) FILTER (late_aircraft_delay > 0), 0),
        coalesce(sum(weather_delay) FILTER (weather_delay > 0), 0)
    ] AS minutes
    FROM flights
    GROUP BY airline, year, month
)
SELECT airline, year, month, list_sum(minutes)::BIGINT AS total_minutes,
       minutes[1] / total_minutes AS air_system_share,
       minutes[2] / total_minutes AS security_share,
       minutes[3] / total_minutes AS airline_share,
       minutes[4] / total_minutes AS late_aircraft_share,
       minutes[5] / total_minutes AS weather_share,
       ['AIR_SYSTEM_DELAY', 'SECURITY_DELAY', 'AIRLINE_DELAY', 'LATE_AIRCRAFT_DELAY',
        'WEATHER_DELAY'][list_position(minutes, list_max(minutes))] AS leading_cause
FROM totals
WHERE total_minutes > 0
