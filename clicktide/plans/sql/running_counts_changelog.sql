WITH running AS (
    SELECT DISTINCT product, timestamp_hour, batch_ms,
           count(*) FILTER (action = 'purchase') OVER w AS purchase_count,
           count(*) FILTER (action = 'add_to_cart') OVER w AS add_to_cart_count,
           count(*) FILTER (action = 'page_view') OVER w AS page_view_count
    FROM (SELECT *, (floor(broker_ms / 4000)::BIGINT + 1) * 4000 AS batch_ms FROM used_lines)
    WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY batch_ms)
)
SELECT *, coalesce(page_view_count // nullif(purchase_count, 0), 0) AS under_exposed FROM running
