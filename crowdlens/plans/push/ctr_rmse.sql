-- Root mean squared error of each push's past click rate.
SELECT doc_id, count(*) AS row_cnt, sqrt(avg(pow(wilson_ctr_30 - label, 2))) AS rmse
FROM push_feature
WHERE doc_id IS NOT NULL AND label IN (0, 1) AND isfinite(wilson_ctr_30)
GROUP BY doc_id
