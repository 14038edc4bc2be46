-- Phones that an account reaches indirectly within four hops.
WITH RECURSIVE links AS (
    SELECT 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum', 'nick') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst FROM links UNION SELECT tie, account FROM links
), walks (origin, vertex, hops) AS (
    SELECT account, account, 0 FROM links
    UNION
    SELECT origin, dst, hops + 1 FROM walks JOIN arcs ON src = vertex WHERE hops < 4
), shortest AS (
    SELECT origin, vertex, min(hops) AS hops FROM walks GROUP BY origin, vertex
)
SELECT origin[5:] AS uid, list(vertex[8:] ORDER BY vertex) AS phones, count(*) AS phone_cnt
FROM shortest
WHERE hops >= 2 AND vertex LIKE 'mobile:%'
GROUP BY origin
