-- The 50 unmeasured creatives with most devices.
WITH measured AS (
    SELECT mate_id FROM device_profile
    WHERE dt BETWEEN '2021-05-16' AND '2021-06-16' AND coalesce(is_low_cost_retain, is_profit_retain) IS NOT NULL
), reach AS (
    SELECT mate_id, count(DISTINCT hdid) AS device_cnt
    FROM device_profile ANTI JOIN measured USING (mate_id)
    WHERE mate_id IS NOT NULL
    GROUP BY mate_id
)
SELECT *, row_number() OVER (ORDER BY device_cnt DESC, mate_id)::INTEGER AS place
FROM reach
QUALIFY place <= 50
