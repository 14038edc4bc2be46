-- Size of each partition of the link table once the devices of 16 November are cleaned.
SELECT dt, link_type, count(*) AS row_cnt, count(DISTINCT uid) AS account_cnt
FROM identity_link
WHERE strftime(try_cast(dt AS DATE), '%Y-%m-%d') = dt AND link_type IN ('mobile', 'idnum', 'hdid', 'nick')
  AND (dt <> '2021-11-16' OR link_type <> 'hdid' OR cnt >= 2)
GROUP BY dt, link_type
