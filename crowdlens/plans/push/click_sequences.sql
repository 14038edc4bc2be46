-- Each device's distinct clicks by day and push.
SELECT hdid, list(doc_id ORDER BY dt, doc_id) AS docs, count(*)::INTEGER AS doc_cnt
FROM (SELECT DISTINCT hdid, doc_id, dt FROM push_click WHERE hdid IS NOT NULL AND doc_id IS NOT NULL)
GROUP BY hdid
HAVING count(*) >= 2
