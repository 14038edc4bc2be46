-- Acquired devices with defaults, top brands, installed apps and streaming apps.
WITH brands AS (
    SELECT DISTINCT lower(entry_key) AS brand FROM lookup_entry WHERE dict_name = 'brand' AND entry_rank <= 30
), apps AS (
    SELECT hdid, max(applist) AS applist FROM device_list WHERE dt = '2021-06-16' AND list_type = 3 GROUP BY hdid
), snapshots AS (
    SELECT hdid, max(live_cnt) AS live_cnt FROM device_day WHERE dt = '2021-06-28' GROUP BY hdid
)
SELECT device.hdid, mate_id,
       coalesce(is_low_cost_retain, 2) AS is_low_cost_retain, coalesce(is_profit_retain, 2) AS is_profit_retain,
       coalesce(sys, '2') AS sys, coalesce(sex, 'other') AS sex, coalesce(age, 'other') AS age,
       coalesce(start_cnt_d7, 0) AS start_cnt_d7, coalesce(total_watch_dr_d7, 0) AS total_watch_dr_d7,
       coalesce(brand, 'other') AS sjp, coalesce(applist, '') AS applists,
       if(snapshots.hdid IS NULL, 1, live_cnt) AS live_cnt
FROM device_profile AS device
LEFT JOIN brands ON brand = lower(device.sjp)
LEFT JOIN apps ON apps.hdid = device.hdid
LEFT JOIN snapshots ON snapshots.hdid = device.hdid
WHERE dt BETWEEN '2021-05-16' AND '2021-06-16' AND mate_id IS NOT NULL
