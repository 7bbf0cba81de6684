WITH lives AS (
    SELECT *, sum(opens) OVER (PARTITION BY product, timestamp_hour ORDER BY broker_ms) AS life
    FROM (
        SELECT *, coalesce(broker_ms - lag(broker_ms) OVER w > 7200000, true)::INT AS opens
        FROM used_lines
        WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY broker_ms)
    )
)
SELECT product, timestamp_hour, min(broker_ms) AS first_ms, max(broker_ms) AS last_ms,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM lives
GROUP BY product, timestamp_hour, life
