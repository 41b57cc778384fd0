WITH latest AS (
    SELECT * FROM flight_revisions
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day, airline, flight_number, origin_airport
        ORDER BY revision_id DESC) = 1
)
SELECT * FROM flights f
WHERE NOT EXISTS (
    SELECT 1 FROM latest r
    WHERE r.year IS NOT DISTINCT FROM f.year
      AND r.month IS NOT DISTINCT FROM f.month
      AND r.day IS NOT DISTINCT FROM f.day
      AND r.airline IS NOT DISTINCT FROM f.airline
      AND r.flight_number IS NOT DISTINCT FROM f.flight_number
      AND r.origin_airport IS NOT DISTINCT FROM f.origin_airport)
UNION ALL
SELECT * EXCLUDE (revision_id, change_kind) FROM latest WHERE change_kind <> 'delete'
