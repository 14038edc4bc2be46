-- The snapshots that each possible churn run day needs, with their sizes.
WITH days AS (
    SELECT dt, count(*) AS row_cnt, count(*) FILTER (churn_label IN (0, 1)) AS labelled_cnt
    FROM device_day
    GROUP BY dt
), needs (offset_days, needed_for) AS (
    VALUES (0, 'train'), (-2, 'train'), (-6, 'train'), (-8, 'train'), (30, 'holdout'), (-46, 'model')
), needed AS (
    SELECT replace(days.dt, '-', '') AS run_day, offset_days, needed_for,
           strftime(try_cast(days.dt AS DATE) + offset_days, '%Y-%m-%d') AS dt
    FROM days, needs
    WHERE strftime(try_cast(days.dt AS DATE), '%Y-%m-%d') = days.dt AND days.dt BETWEEN '1900' AND '3000'
)
SELECT needed.*, coalesce(row_cnt, 0) AS row_cnt, coalesce(labelled_cnt, 0) AS labelled_cnt
FROM needed LEFT JOIN days USING (dt)
