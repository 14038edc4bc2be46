-- Each vertex with the smallest account that reaches it.
WITH RECURSIVE links AS (
    SELECT 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst FROM links UNION SELECT tie, account FROM links
), reached (vertex, account) AS (
    SELECT account, account FROM links
    UNION
    SELECT dst, account FROM reached JOIN arcs ON src = vertex WHERE dst NOT LIKE 'uid:%' OR account < dst
), members AS (
    SELECT vertex, min(account)[5:] AS group_uid FROM reached GROUP BY vertex
)
SELECT split_part(vertex, ':', 1) AS vertex_type, substr(vertex, instr(vertex, ':') + 1) AS vertex_value,
       group_uid, count(*) OVER (PARTITION BY group_uid) AS group_size
FROM members
