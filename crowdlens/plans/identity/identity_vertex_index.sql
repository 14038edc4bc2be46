-- Dense vertex ids by type and value.
WITH links AS (
    SELECT * FROM identity_link WHERE dt = '2021-11-16' AND uid <> '' AND link_value <> ''
), vertices AS (
    SELECT *, row_number() OVER (ORDER BY vertex_type, vertex_value) - 1 AS vertex_id
    FROM (SELECT 'uid' AS vertex_type, uid AS vertex_value FROM links UNION SELECT link_type, link_value FROM links)
)
SELECT * FROM vertices
