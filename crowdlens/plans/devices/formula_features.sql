-- Dummy-coded positions of the snapshots of 3 June, with levels from the weeks before.
WITH snapshots AS (
    SELECT row_number() OVER () AS snapshot, hdid, dt, return_label,
           [sex, coalesce(age, 'other'), city_level, sjp, sys, bd_consum, bd_marriage, bd_subconsum, bd_age] AS terms
    FROM device_day
), long AS MATERIALIZED (
    SELECT * EXCLUDE (terms), unnest(range(9)) AS term, unnest(terms) AS level FROM snapshots
), levels AS (
    SELECT term, level,
           row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, level) AS place,
           count(*) OVER (PARTITION BY term) AS last_place
    FROM long
    WHERE dt BETWEEN '2021-05-13' AND '2021-06-01' AND level IS NOT NULL
    GROUP BY term, level
), coded AS (
    SELECT term, level, (row_number() OVER (ORDER BY term, place) - 1)::INTEGER AS slot
    FROM levels
    WHERE place < last_place
)
SELECT hdid, return_label, (SELECT count(*) FROM coded)::INTEGER AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS positions
FROM long JOIN levels USING (term, level) LEFT JOIN coded USING (term, level)
WHERE dt = '2021-06-03'
GROUP BY snapshot, hdid, return_label
HAVING count(*) = 9
