WITH snapshots AS (
    SELECT *, dt <> '2021-07-14' AS in_base
    FROM device_day WHERE dt IN ('2021-05-21', '2021-05-23', '2021-05-27', '2021-05-29', '2021-07-14')
), numbers AS (
    SELECT in_base, feature, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT in_base, COLUMNS('(?:_cnt|_days|_dr|_money|_day)_d[0-9]+$|^live_cnt$')::DOUBLE FROM snapshots)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (in_base))))
), sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) AS n FROM numbers WHERE in_base AND x IS NOT NULL GROUP BY feature
), cuts AS (
    SELECT feature, list(xs[ceil(k * n / 10)::INT]) AS cuts FROM sorted, range(1, 10) AS deciles(k) GROUP BY feature
), binned AS (
    SELECT in_base, feature,
        CASE WHEN x IS NOT NULL THEN coalesce(len(list_filter(cuts, lambda cut: cut < x)), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT in_base, feature, bin
    FROM snapshots UNPIVOT INCLUDE NULLS (bin FOR feature IN (
        sex, bd_consum, bd_marriage, bd_subconsum, sys, start_period_d7, start_period_d14, start_period_d30, city_level, sjp
    ))
), shares AS (
    SELECT feature, bin, count(*) FILTER (in_base) AS base_cnt, count(*) FILTER (NOT in_base) AS current_cnt,
        (base_cnt + 1) / sum(base_cnt + 1) OVER (PARTITION BY feature) AS b,
        (current_cnt + 1) / sum(current_cnt + 1) OVER (PARTITION BY feature) AS c
    FROM binned GROUP BY feature, bin
)
SELECT feature,
    coalesce(max(base_cnt) FILTER (bin IS NULL), 0) AS base_missing_cnt,
    coalesce(max(current_cnt) FILTER (bin IS NULL), 0) AS current_missing_cnt,
    count(*) AS bin_cnt,
    sum((c - b) * ln(c / b)) AS psi
FROM shares
GROUP BY feature
