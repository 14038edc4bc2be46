-- TF-IDF of each device's installed apps.
WITH scanned AS (
    SELECT hdid, max(applist) AS applist
    FROM device_list
    WHERE dt = '2021-06-16' AND list_type = 3 AND hdid IS NOT NULL
    GROUP BY hdid
), counted AS (
    SELECT hdid, app, count(*) AS tf, count(*) OVER (PARTITION BY app) AS df
    FROM (SELECT hdid, unnest(string_split(lower(applist), '|')) AS app FROM scanned)
    WHERE app <> ''
    GROUP BY hdid, app
)
SELECT *, tf * ln(((SELECT count(*) FROM scanned) + 1) / (df + 1)) AS tfidf
FROM counted
