-- Each creative's mean of each min-max scaled counter.
WITH long AS (
    UNPIVOT (
        SELECT mate_id, coalesce(COLUMNS('^(.*_d[137])$'), 0) AS "\1"
        FROM device_profile
        WHERE dt BETWEEN '2021-05-16' AND '2021-06-16' AND mate_id IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (mate_id)) INTO NAME feature VALUE amount
), scaled AS (
    SELECT mate_id, feature,
           (amount - min(amount) OVER alike) / nullif(max(amount) OVER alike - min(amount) OVER alike, 0) AS share
    FROM long
    WINDOW alike AS (PARTITION BY feature)
)
SELECT mate_id, feature, count(*) AS row_cnt, avg(coalesce(share, 0.5)) AS mean_scaled
FROM scaled
GROUP BY mate_id, feature
