WITH runs AS (
    SELECT epoch_ms(TIMESTAMP '2025-03-17 00:00:00') + n * 14400000 AS run_ms FROM range(19) t(n)
),
results AS (
    SELECT product, timestamp_hour,
           count(*) FILTER (action = 'purchase') AS purchase_count,
           count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
           count(*) FILTER (action = 'page_view') AS page_view_count,
           run_ms
    FROM used_lines JOIN runs ON broker_ms < run_ms AND timestamp_hour >= run_ms - 21600000
    GROUP BY ALL
)
SELECT * FROM results QUALIFY run_ms = max(run_ms) OVER (PARTITION BY timestamp_hour)
