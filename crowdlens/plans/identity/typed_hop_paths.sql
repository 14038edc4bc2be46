WITH RECURSIVE links AS (
    SELECT DISTINCT 'uid:' || uid AS a, link_type || ':' || link_value AS b, link_type
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum', 'hdid', 'nick') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT a, b FROM links UNION ALL SELECT b, a FROM links
), walks AS (
    SELECT DISTINCT source_type, target_type, [b] AS path
    FROM links JOIN (VALUES ('hdid', 'idnum'), ('nick', 'mobile')) AS searches(source_type, target_type)
        ON link_type = source_type
    UNION ALL
    SELECT source_type, target_type, list_append(path, b)
    FROM walks JOIN arcs ON a = path[-1]
    WHERE len(path) <= 4 AND NOT list_contains(path, b)
)
SELECT source_type, target_type, path[1] AS source, path[-1] AS target, (len(path) - 1)::INT AS hops, path
FROM walks
WHERE starts_with(path[-1], target_type || ':')
QUALIFY row_number() OVER (PARTITION BY source, target_type ORDER BY hops, target, path) = 1
