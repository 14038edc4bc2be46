-- AUC per day from the mean ranks of the clicked offers (Mann-Whitney).
WITH ranked AS (
    SELECT dt, label,
           rank() OVER (PARTITION BY dt ORDER BY wilson_ctr_7)
               + (count(*) OVER (PARTITION BY dt, wilson_ctr_7) - 1) / 2 AS mean_rank
    FROM push_feature
    WHERE label IN (0, 1) AND isfinite(wilson_ctr_7)
)
SELECT dt,
       count(*) FILTER (label = 1) AS positive_cnt,
       count(*) FILTER (label = 0) AS negative_cnt,
       (sum(mean_rank) FILTER (label = 1) - positive_cnt * (positive_cnt + 1) / 2)
           / nullif(positive_cnt * negative_cnt, 0) AS auc
FROM ranked
GROUP BY dt
