-- Current labelled profiles and old fraud cases, with derived inputs.
SELECT uid, dt, label, (dt::DATE - regtime::DATE)::INTEGER AS reg_day,
       coalesce(chid_90 / nullif(alldt_90, 0), 0) AS avg_chid_times_90,
       coalesce(paymethod_90 / nullif(alldt_90, 0), 0) AS avg_method_times_90,
       coalesce(buyerid_cnt / nullif(alldt_90, 0), 0) AS buyer_pay_ratio
FROM (SELECT DISTINCT * FROM risk_feature)
WHERE (dt = '2021-11-29' AND label IN (0, 1) OR dt = '2021-08-31' AND label = 1)
  AND regexp_full_match(uid, '[0-9]+') AND try_cast(uid AS BIGINT) > 0
