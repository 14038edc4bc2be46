-- Payers with other known fraud accounts within four hops.
WITH RECURSIVE links AS (
    SELECT 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst FROM links UNION SELECT tie, account FROM links
), walks (origin, vertex, hops) AS (
    SELECT 'uid:' || userid, 'uid:' || userid, 0 FROM pay_order WHERE dt = '20211130'
    UNION
    SELECT origin, dst, hops + 1 FROM walks JOIN arcs ON src = vertex WHERE hops < 4
), shortest AS (
    SELECT origin, vertex, min(hops) AS hops FROM walks GROUP BY origin, vertex
)
SELECT origin[5:] AS uid, count(*) AS fraud_cnt, min(hops) AS hops,
       first(vertex[5:] ORDER BY shortest.hops, vertex) AS nearest_uid
FROM shortest
WHERE shortest.hops >= 2 AND vertex IN (SELECT 'uid:' || uid FROM risk_feature WHERE label = 1)
GROUP BY origin
