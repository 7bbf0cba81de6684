WITH lives AS (
    SELECT *, sum(opens) OVER (PARTITION BY product, timestamp_hour ORDER BY broker_ms) AS life
    FROM (
        SELECT *, coalesce(broker_ms - lag(broker_ms) OVER w > 7200000, true)::INT AS opens
        FROM used_lines
        WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY broker_ms)
    )
),
hours AS (
    SELECT unnest(generate_series(ceil(min(broker_ms) / 3600000)::BIGINT,
                                  floor(max(broker_ms) / 3600000)::BIGINT)) * 3600000 AS published_ms
    FROM inspected_messages
),
snapshots AS (
    SELECT published_ms, published_ms - unnest(range(7)) * 4000 AS taken_ms FROM hours
),
latest AS (
    SELECT published_ms, product, timestamp_hour, max(taken_ms) AS taken_ms, max(life) AS life
    FROM lives JOIN snapshots ON broker_ms < taken_ms AND broker_ms >= taken_ms - 7200000
    GROUP BY published_ms, product, timestamp_hour
)
SELECT published_ms, product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM latest JOIN lives USING (product, timestamp_hour, life)
WHERE broker_ms < taken_ms
GROUP BY ALL
