-- Lasting vertex ids by first day, type and value.
WITH links AS (
    SELECT * FROM identity_link WHERE uid <> '' AND link_value <> ''
), sightings AS (
    SELECT 'uid' AS vertex_type, uid AS vertex_value, dt FROM links
    UNION
    SELECT link_type, link_value, dt FROM links
)
SELECT vertex_type, vertex_value,
       row_number() OVER (ORDER BY min(dt), vertex_type, vertex_value) - 1 AS vertex_id,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM sightings
GROUP BY vertex_type, vertex_value
