WITH lags AS (
    SELECT airline,
           IF(year BETWEEN 1 AND 9999, reported_at::DATE - try(make_date(year, month, day)), NULL)
               AS lag_days
    FROM flights
)
SELECT airline,
       CASE WHEN lag_days < 0 THEN 'early'
            WHEN lag_days BETWEEN 0 AND 1 THEN '0-1'
            WHEN lag_days BETWEEN 2 AND 7 THEN '2-7'
            WHEN lag_days BETWEEN 8 AND 30 THEN '8-30'
            WHEN lag_days > 30 THEN '31+'
            ELSE 'unknown' END AS lag_band,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY airline) AS record_share,
       max(lag_days)::INT AS max_lag_days
FROM lags
GROUP BY airline, lag_band
