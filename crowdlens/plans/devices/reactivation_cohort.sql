-- One snapshot per lapsed device, with that day's event lists.
WITH lapsed AS (
    SELECT hdid, dt, is_exposure, return_label, coalesce(age, 'other') AS age, coalesce(applist, '') AS applist
    FROM device_day
    WHERE dt BETWEEN '2021-05-13' AND '2021-06-01' AND hdid IS NOT NULL
      AND strftime(try_cast(dt AS DATE), '%Y-%m-%d') = dt
      AND strftime(try_cast(last_active_dt AS DATE), '%Y-%m-%d') = last_active_dt
      AND try_cast(dt AS DATE) - try_cast(last_active_dt AS DATE) >= 3
), cohort AS (
    SELECT * FROM lapsed
    QUALIFY row_number() OVER (
        PARTITION BY hdid
        ORDER BY is_exposure DESC NULLS LAST, dt, return_label DESC NULLS LAST, age DESC, applist DESC
    ) = 1
)
SELECT cohort.*,
       coalesce(max(event_act_list_d4_d7), '') AS event_act_list_d4_d7,
       coalesce(max(event_act_list_d8_d14), '') AS event_act_list_d8_d14,
       coalesce(max(event_act_list_d15_d30), '') AS event_act_list_d15_d30
FROM cohort LEFT JOIN device_list USING (hdid, dt)
GROUP BY ALL
