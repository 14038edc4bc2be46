-- Frequency-ordered index of each category value; values unseen in training share the next one.
WITH long AS (
    UNPIVOT (
        SELECT dt, sex, bd_consum, bd_marriage, bd_subconsum, sys, start_period_d7, start_period_d14,
               start_period_d30, city_level, sjp, tag_type
        FROM push_feature
        WHERE dt = '2021-05-18' OR dt IN ('2021-05-01', '2021-05-08', '2021-05-15', '2021-05-22', '2021-05-28')
    ) ON COLUMNS(* EXCLUDE (dt)) INTO NAME feature VALUE category
), counted AS (
    SELECT feature, category,
           count(*) FILTER (dt <> '2021-05-18') AS train_cnt,
           count(*) FILTER (dt = '2021-05-18') AS holdout_cnt
    FROM long
    GROUP BY feature, category
)
SELECT feature, category,
       CASE WHEN train_cnt > 0
            THEN row_number() OVER (PARTITION BY feature ORDER BY train_cnt DESC, category) - 1
            ELSE count(*) FILTER (train_cnt > 0) OVER (PARTITION BY feature)
       END::INTEGER AS category_index,
       train_cnt, holdout_cnt
FROM counted
