-- Follows from older accounts, per followed account.
WITH edges AS MATERIALIZED (
    SELECT fields[1]::BIGINT AS src, fields[2]::BIGINT AS dst, coalesce(fields[3], '1')::BIGINT AS weight
    FROM (SELECT line_text, string_split(line_text, ',') AS fields FROM edge_line)
    WHERE regexp_full_match(line_text, ' *[0-9]{1,18} *, *[0-9]{1,18} *(, *[0-9]{1,9} *)?')
), ages AS (
    SELECT uid, DATE '2021-11-30' - min(regtime)::DATE AS age FROM risk_feature GROUP BY uid
)
SELECT dst AS vertex, count(*) AS older_cnt, avg(follower.age) AS avg_age_days
FROM edges
JOIN ages AS follower ON follower.uid = src::VARCHAR
JOIN ages AS followed ON followed.uid = dst::VARCHAR
WHERE follower.age > followed.age
GROUP BY dst
