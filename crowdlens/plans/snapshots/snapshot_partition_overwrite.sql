-- Size of each day of the click table once 28 May is cleaned.
WITH stored AS (
    SELECT * FROM push_click WHERE dt <> '2021-05-28' AND strftime(try_cast(dt AS DATE), '%Y-%m-%d') = dt
    UNION ALL
    SELECT DISTINCT * FROM push_click WHERE dt = '2021-05-28' AND hdid IS NOT NULL AND doc_id IS NOT NULL
)
SELECT dt, count(*) AS row_cnt, count(DISTINCT hdid) AS device_cnt, count(DISTINCT doc_id) AS push_cnt
FROM stored
GROUP BY dt
