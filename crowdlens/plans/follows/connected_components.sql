-- Smallest reachable vertex, passed on until no label falls any more.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT fields[1]::BIGINT AS src, fields[2]::BIGINT AS dst, coalesce(fields[3], '1')::BIGINT AS weight
    FROM (SELECT line_text, string_split(line_text, ',') AS fields FROM edge_line)
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?')
), arcs AS (
    SELECT * FROM edges UNION ALL SELECT dst, src, weight FROM edges
), labels (vertex, component) USING KEY (vertex) AS (
    SELECT DISTINCT src, src FROM arcs
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels AS changed
    JOIN arcs ON src = changed.vertex
    JOIN recurring.labels AS known ON known.vertex = dst AND changed.component < known.component
    GROUP BY dst
)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS component_size
FROM labels
