-- Fully tagged profiles as numeric codes.
SELECT hdid,
       coalesce(talk_dr > 137, false)::INTEGER AS talk_label,
       coalesce(sing_dr > 300, false)::INTEGER AS sing_label,
       ([
           if(bd_sex = 'F', 0, 1),
           CASE bd_age WHEN '18以下' THEN 6 WHEN '18-24' THEN 3 WHEN '25-34' THEN 7 WHEN '35-44' THEN 1
                       WHEN '45-54' THEN 4 WHEN '55-64' THEN 8 WHEN '65以上' THEN 5 ELSE 0 END,
           CASE bd_consume WHEN '低' THEN 0 WHEN '中' THEN 1 ELSE 2 END,
           if(bd_marriage = '已婚', 0, 1)
       ] || [if(flag = 'Y', 0, 1) FOR flag IN flags])::DOUBLE[] AS codes
FROM (
    SELECT *, [bd_high_value, bd_low_value, bd_sing, bd_dance, bd_talk, bd_outdoor, bd_game, bd_sport] AS flags
    FROM device_profile
)
WHERE list_count([bd_sex, bd_age, bd_consume, bd_marriage] || flags) = 12
