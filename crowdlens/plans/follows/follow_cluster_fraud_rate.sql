-- Known fraud per cluster, a cluster being the label voted over iterations 5 to 8.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT fields[1]::BIGINT AS src, fields[2]::BIGINT AS dst, coalesce(fields[3], '1')::BIGINT AS weight
    FROM (SELECT line_text, string_split(line_text, ',') AS fields FROM edge_line)
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?')
), arcs AS (
    SELECT * FROM edges UNION ALL SELECT dst, src, weight FROM edges
), labels (iteration, vertex, label) AS (
    SELECT DISTINCT 0, src, src FROM arcs
    UNION ALL
    SELECT iteration + 1, dst, first(label ORDER BY total DESC, label DESC)
    FROM (
        SELECT iteration, dst, label, sum(weight) AS total
        FROM labels JOIN arcs ON src = vertex
        WHERE iteration < 8
        GROUP BY iteration, dst, label
    )
    GROUP BY iteration, dst
), accounts AS (
    SELECT first(label ORDER BY votes DESC, label DESC) AS cluster,
           vertex::VARCHAR IN (SELECT uid FROM risk_feature WHERE risk_feature.label = 1) AS is_fraud
    FROM (SELECT vertex, label, count(*) AS votes FROM labels WHERE iteration >= 5 GROUP BY vertex, label)
    GROUP BY vertex
)
SELECT cluster, count(*) AS account_cnt, count(*) FILTER (is_fraud) AS fraud_cnt,
       fraud_cnt / account_cnt AS fraud_rate
FROM accounts
GROUP BY cluster
