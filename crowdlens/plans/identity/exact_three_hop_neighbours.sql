-- Ordered pairs of vertices whose shortest path has three edges.
WITH RECURSIVE links AS (
    SELECT 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst FROM links UNION SELECT tie, account FROM links
), walks (origin, vertex, hops) AS (
    SELECT src, src, 0 FROM arcs
    UNION
    SELECT origin, dst, hops + 1 FROM walks JOIN arcs ON src = vertex WHERE hops < 3
), shortest AS (
    SELECT origin, vertex, min(hops) AS hops FROM walks GROUP BY origin, vertex
)
SELECT split_part(origin, ':', 1) AS src_type, substr(origin, instr(origin, ':') + 1) AS src_value,
       split_part(vertex, ':', 1) AS dst_type, substr(vertex, instr(vertex, ':') + 1) AS dst_value
FROM shortest
WHERE hops = 3
