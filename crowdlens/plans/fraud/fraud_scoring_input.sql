-- Derived inputs of the accounts that paid on 30 November.
SELECT uid, (dt::DATE - regtime::DATE)::INTEGER AS reg_day,
       coalesce(chid_90 / nullif(alldt_90, 0), 0) AS avg_chid_times_90,
       coalesce(paymethod_90 / nullif(alldt_90, 0), 0) AS avg_method_times_90,
       coalesce(buyerid_cnt / nullif(alldt_90, 0), 0) AS buyer_pay_ratio
FROM risk_feature
WHERE dt = '2021-11-30' AND regexp_full_match(uid, '[0-9]+') AND try_cast(uid AS BIGINT) > 0
  AND uid IN (SELECT userid FROM pay_order WHERE dt = '20211130')
