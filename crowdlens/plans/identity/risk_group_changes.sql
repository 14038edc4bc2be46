-- Each account's group on two days, compared by a digest of its members.
WITH RECURSIVE links AS (
    SELECT dt, 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt IN ('2021-11-15', '2021-11-16') AND link_type IN ('mobile', 'idnum')
      AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT dt, account AS src, tie AS dst FROM links UNION SELECT dt, tie, account FROM links
), reached (dt, src, account) AS (
    SELECT dt, account, account FROM links
    UNION
    SELECT dt, dst, account FROM reached JOIN arcs USING (dt, src) WHERE dst NOT LIKE 'uid:%' OR account < dst
), accounts AS (
    SELECT dt, src[5:] AS uid, min(account)[5:] AS group_uid FROM reached WHERE src LIKE 'uid:%' GROUP BY dt, src
), described AS (
    SELECT * FROM accounts JOIN (
        SELECT dt, group_uid, count(*) AS size, md5(list(uid ORDER BY uid)::VARCHAR) AS digest
        FROM accounts
        GROUP BY dt, group_uid
    ) USING (dt, group_uid)
)
SELECT uid, earlier.group_uid AS old_group, later.group_uid AS new_group,
       earlier.size AS old_size, later.size AS new_size,
       CASE WHEN earlier.size IS NULL THEN 'new' WHEN later.size IS NULL THEN 'gone'
            WHEN earlier.digest = later.digest THEN 'same' ELSE 'changed' END AS status
FROM (SELECT * FROM described WHERE dt = '2021-11-15') AS earlier
FULL JOIN (SELECT * FROM described WHERE dt = '2021-11-16') AS later USING (uid)
