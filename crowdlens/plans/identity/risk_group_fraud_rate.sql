-- Known fraud and orders per group of connected accounts.
WITH RECURSIVE links AS (
    SELECT 'uid:' || uid AS account, link_type || ':' || link_value AS tie
    FROM identity_link
    WHERE dt = '2021-11-16' AND link_type IN ('mobile', 'idnum') AND uid <> '' AND link_value <> ''
), arcs AS (
    SELECT account AS src, tie AS dst FROM links UNION SELECT tie, account FROM links
), reached (vertex, account) AS (
    SELECT account, account FROM links
    UNION
    SELECT dst, account FROM reached JOIN arcs ON src = vertex WHERE dst NOT LIKE 'uid:%' OR account < dst
), members AS (
    SELECT vertex, min(account)[5:] AS group_uid FROM reached GROUP BY vertex
), accounts AS (
    SELECT vertex[5:] AS uid, group_uid FROM members WHERE vertex LIKE 'uid:%'
)
SELECT group_uid, count(DISTINCT accounts.uid) AS account_cnt, count(DISTINCT fraud.uid) AS fraud_cnt,
       fraud_cnt / account_cnt AS fraud_rate, count(DISTINCT order_id) AS order_cnt
FROM accounts
LEFT JOIN (SELECT DISTINCT uid FROM risk_feature WHERE label = 1) AS fraud ON fraud.uid = accounts.uid
LEFT JOIN pay_order ON userid = accounts.uid
GROUP BY group_uid
HAVING account_cnt >= 2
