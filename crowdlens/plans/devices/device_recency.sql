-- Days since each device's last plausible activity.
WITH latest AS (
    SELECT hdid, max(try_cast(last_active_dt AS DATE)) AS active
    FROM device_day
    WHERE hdid IS NOT NULL
      AND strftime(try_cast(last_active_dt AS DATE), '%Y-%m-%d') = last_active_dt
      AND last_active_dt BETWEEN '1900-01-01' AND '2021-07-14'
    GROUP BY hdid
)
SELECT hdid, strftime(active, '%Y%m%d') AS last_active_day,
       (DATE '2021-07-14' - active)::INTEGER AS lost_days, lost_days >= 3 AS lapsed
FROM latest
