-- Established links as weighted edges between vertex ids.
WITH links AS (
    SELECT * FROM identity_link WHERE dt = '2021-11-16' AND uid <> '' AND link_value <> ''
), vertices AS (
    SELECT *, row_number() OVER (ORDER BY vertex_type, vertex_value) - 1 AS vertex_id
    FROM (SELECT 'uid' AS vertex_type, uid AS vertex_value FROM links UNION SELECT link_type, link_value FROM links)
)
SELECT tie.vertex_id AS src_id, account.vertex_id AS dst_id, link_type || '_conn' AS conn,
       if(link_type = 'hdid', sum(cnt), 1)::BIGINT AS weight
FROM links
JOIN vertices AS tie ON tie.vertex_type = link_type AND tie.vertex_value = link_value
JOIN vertices AS account ON account.vertex_type = 'uid' AND account.vertex_value = uid
WHERE link_type <> 'hdid' OR cnt >= 2
GROUP BY src_id, dst_id, link_type
