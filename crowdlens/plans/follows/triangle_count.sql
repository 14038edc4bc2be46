-- Triangles through each vertex.
WITH edges AS MATERIALIZED (
    SELECT fields[1]::BIGINT AS src, fields[2]::BIGINT AS dst, coalesce(fields[3], '1')::BIGINT AS weight
    FROM (SELECT line_text, string_split(line_text, ',') AS fields FROM edge_line)
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?')
), arcs AS (
    SELECT * FROM edges UNION ALL SELECT dst, src, weight FROM edges
), rising AS (
    SELECT DISTINCT src, dst FROM arcs WHERE src < dst
), corners AS (
    SELECT unnest([low.src, low.dst, high.dst]) AS vertex
    FROM rising AS low
    JOIN rising AS high ON high.src = low.dst
    JOIN rising AS closing ON closing.src = low.src AND closing.dst = high.dst
)
SELECT src AS vertex, count(corners.vertex) AS triangle_cnt
FROM (SELECT DISTINCT src FROM arcs) LEFT JOIN corners ON corners.vertex = src
GROUP BY src
