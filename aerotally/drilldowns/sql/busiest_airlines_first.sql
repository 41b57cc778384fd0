SELECT airline, count(*) AS flights FROM flights GROUP BY ALL ORDER BY count(*) DESC
