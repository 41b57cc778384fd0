SELECT * FROM (VALUES
    ('flights', (SELECT count(*) FROM flights)),
    ('airlines', (SELECT count(*) FROM airlines)),
    ('airports', (SELECT count(*) FROM airports))
) AS counts (view_name, row_count)
