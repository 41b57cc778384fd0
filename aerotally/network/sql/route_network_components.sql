WITH RECURSIVE flown AS (
    SELECT origin_airport AS a, destination_airport AS b FROM flights WHERE cancelled = 0 AND a <> b
), links AS (
    SELECT a, b FROM flown UNION SELECT b, a FROM flown
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT a AS airport_code, min(b) AS component, count(*) AS component_size
FROM reachable
GROUP BY a
