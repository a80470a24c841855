WITH RECURSIVE hot AS (
    SELECT floor(2 * latitude)::INT AS y, floor(2 * longitude)::INT AS x, count(*) AS n,
           count(*) FILTER (label_is_fraud) AS bad
    FROM bank_transactions
    WHERE label_is_fraud IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY y, x
    QUALIFY bad >= 2 AND bad * sum(n) OVER () > 2 * n * sum(bad) OVER ()
),
reach AS (
    SELECT *, y AS to_y, x AS to_x FROM hot
    UNION
    SELECT reach.y, reach.x, reach.n, reach.bad, hot.y, hot.x
    FROM reach JOIN hot ON abs(hot.y - to_y) <= 1 AND abs(hot.x - to_x) <= 1
)
SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(*) AS cells, sum(n)::BIGINT AS transactions,
       sum(bad)::BIGINT AS frauds
FROM (SELECT y, x, n, bad, min([to_y, to_x]) AS lowest FROM reach GROUP BY ALL)
GROUP BY lowest
