-- Positions of each snapshot's channels in the vocabulary of 29 May.
WITH vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT channel)), []) AS channels
    FROM (SELECT unnest(string_split(biz_watch_top5_d30, ',')) AS channel FROM device_day WHERE dt = '2021-05-29')
    WHERE channel <> ''
)
SELECT hdid, dt, len(channels)::INTEGER AS width,
       list_sort(list_distinct([
           list_position(channels, channel) - 1 FOR channel IN string_split(coalesce(biz_watch_top5_d30, ''), ',')
       ])) AS positions
FROM device_day, vocabulary
