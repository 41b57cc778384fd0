SELECT coalesce(cancellation_reason, 'NOT_FILED') AS cancellation_reason, count(*) AS flights
FROM flights
WHERE cancelled = 1
GROUP BY 1
