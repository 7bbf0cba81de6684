WITH hits AS (
    SELECT *, coalesce(ms - lag(ms) OVER w > 1800000, true)::INT AS opens
    FROM used_lines
    WHERE visitor <> '' AND ms BETWEEN broker_ms - 7200000 AND broker_ms + 7200000
    WINDOW w AS (PARTITION BY visitor ORDER BY ms)
)
SELECT visitor, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS hits,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY ms) AS session FROM hits)
GROUP BY visitor, session
