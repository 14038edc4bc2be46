-- Identities by label propagation and a vote over iterations 20 to 23.
WITH RECURSIVE links AS (
    SELECT cnt AS weight, 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type = 'hdid' AND cnt >= 2 AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst, weight FROM links UNION ALL SELECT tie, account, weight FROM links
), labels (iteration, vertex, label) AS (
    SELECT DISTINCT 0, src, src FROM arcs
    UNION ALL
    SELECT iteration + 1, dst, first(label ORDER BY total DESC, label DESC)
    FROM (
        SELECT iteration, dst, label, sum(weight) AS total
        FROM labels JOIN arcs ON src = vertex
        WHERE iteration < 23
        GROUP BY iteration, dst, label
    )
    GROUP BY iteration, dst
), votes AS (
    SELECT vertex, label, count(*) AS votes, min(iteration) AS since
    FROM labels
    WHERE iteration >= 20
    GROUP BY vertex, label
), members AS (
    SELECT vertex, first(label ORDER BY votes DESC, label DESC) AS winner FROM votes GROUP BY vertex
)
SELECT split_part(vertex, ':', 1) AS vertex_type, substr(vertex, instr(vertex, ':') + 1) AS vertex_value,
       split_part(winner, ':', 1) AS group_type, substr(winner, instr(winner, ':') + 1) AS group_value
FROM members
