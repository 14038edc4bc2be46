-- Edge weight and neighbours per vertex.
WITH edges AS MATERIALIZED (
    SELECT fields[1]::BIGINT AS src, fields[2]::BIGINT AS dst, coalesce(fields[3], '1')::BIGINT AS weight
    FROM (SELECT line_text, string_split(line_text, ',') AS fields FROM edge_line)
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?')
), arcs AS (
    SELECT * FROM edges UNION ALL SELECT dst, src, weight FROM edges
)
SELECT src AS vertex, sum(weight)::BIGINT AS node_weight, count(DISTINCT nullif(dst, src)) AS neighbour_cnt
FROM arcs
GROUP BY src
