-- Quality of the rule "most payments fail", per day.
WITH cells AS (
    SELECT dt,
           count(*) FILTER (label = 1 AND fail_rate > 0.5) AS tp,
           count(*) FILTER (label = 0 AND fail_rate > 0.5) AS fp,
           count(*) FILTER (label = 0 AND fail_rate <= 0.5) AS tn,
           count(*) FILTER (label = 1 AND fail_rate <= 0.5) AS fn
    FROM risk_feature
    WHERE label IN (0, 1) AND isfinite(fail_rate)
    GROUP BY dt
)
SELECT dt, tp + fp + tn + fn AS predict_cnt, tp + fn AS real_cnt, tp + fp AS predict_real_cnt,
       (tp + tn) / nullif(predict_cnt, 0) AS accuracy,
       tp / nullif(predict_real_cnt, 0) AS "precision",
       tp / nullif(real_cnt, 0) AS recall,
       tp, fp, tn, fn
FROM cells
