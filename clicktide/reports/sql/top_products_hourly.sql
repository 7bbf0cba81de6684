WITH hourly AS (
    SELECT product, timestamp_hour,
           count(*) FILTER (action = 'purchase') AS purchase_count,
           count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
           count(*) FILTER (action = 'page_view') AS page_view_count,
           count(DISTINCT visitor) AS unique_visitors
    FROM master_activity
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT timestamp_hour, row_number() OVER w::INT AS place, * EXCLUDE (timestamp_hour)
FROM hourly
WINDOW w AS (PARTITION BY timestamp_hour
             ORDER BY purchase_count DESC, add_to_cart_count DESC, page_view_count DESC, product)
QUALIFY place <= 10
