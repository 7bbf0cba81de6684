SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors
FROM master_activity
WHERE timestamp_hour >= epoch_ms(TIMESTAMP '2025-03-16 18:00:00')
GROUP BY ALL
