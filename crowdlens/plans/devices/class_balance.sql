-- Return labels per day and reward exposure.
SELECT dt, is_exposure,
       count(*) FILTER (return_label = 1) AS positive_cnt,
       count(*) FILTER (return_label = 0) AS negative_cnt,
       count(*) FILTER (return_label IS NULL OR return_label NOT IN (0, 1)) AS unlabelled_cnt,
       positive_cnt / nullif(negative_cnt, 0) AS ratio
FROM device_day
GROUP BY dt, is_exposure
