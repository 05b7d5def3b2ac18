-- Each restaurant with the lowest one that it reaches through links.
WITH RECURSIVE visits AS (
    SELECT restaurant_id AS a,
           lag(restaurant_id) OVER (PARTITION BY user_id ORDER BY order_timestamp, order_id) AS b
    FROM ${purchases}
    WHERE restaurant_id IS NOT NULL
), strong AS (
    SELECT a, b
    FROM (SELECT a, b FROM visits UNION ALL SELECT b, a FROM visits)
    WHERE a <> b
    GROUP BY a, b
    QUALIFY count(*) >= 2 AND 20 * count(*) >= sum(count(*)) OVER (PARTITION BY a)
), links AS (
    SELECT a, b FROM strong INTERSECT SELECT b, a FROM strong
), reached(restaurant_id, a) AS (
    SELECT a, a FROM visits
    UNION
    SELECT restaurant_id, b FROM reached JOIN links USING (a)
)
SELECT restaurant_id, min(a) AS market_id, count(*) AS market_size
FROM reached
GROUP BY ALL
