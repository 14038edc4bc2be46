-- Quality of the share of failed payments at three cut-offs.
WITH cells AS (
    SELECT threshold_pct,
           count(*) FILTER (label = 1 AND fail_rate >= threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND fail_rate >= threshold_pct / 100) AS fp,
           count(*) FILTER (label = 0 AND fail_rate < threshold_pct / 100) AS tn,
           count(*) FILTER (label = 1 AND fail_rate < threshold_pct / 100) AS fn
    FROM (VALUES (70), (80), (90)) AS cuts (threshold_pct) LEFT JOIN risk_feature ON isfinite(fail_rate)
    GROUP BY threshold_pct
)
SELECT threshold_pct, tp + fp + tn + fn AS predict_cnt, tp + fn AS real_cnt, tp + fp AS predict_real_cnt,
       (tp + tn) / nullif(predict_cnt, 0) AS accuracy,
       tp / nullif(predict_real_cnt, 0) AS "precision",
       tp / nullif(real_cnt, 0) AS recall,
       tp, fp, tn, fn
FROM cells
