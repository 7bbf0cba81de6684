WITH hits AS (
    SELECT *, timestamp_hour - timestamp_hour % 86400000 AS timestamp_day,
           CASE WHEN coalesce(referrer, '') = '' THEN '(none)'
                WHEN referrer IN (SELECT referrer FROM referrer_list) THEN referrer
                ELSE '(unlisted)' END AS channel
    FROM master_activity
),
buyers AS (
    SELECT DISTINCT timestamp_day, visitor, true AS bought FROM hits WHERE action = 'purchase'
)
SELECT timestamp_day, channel, count(*) AS hits,
       count(*) / sum(count(*)) OVER (PARTITION BY timestamp_day) AS hit_share,
       count(DISTINCT visitor) FILTER (visitor <> '') AS visitors,
       count(DISTINCT visitor) FILTER (visitor <> '' AND bought) AS buyers
FROM hits LEFT JOIN buyers USING (timestamp_day, visitor)
WHERE referrer IS DISTINCT FROM 'Internal'
GROUP BY timestamp_day, channel
