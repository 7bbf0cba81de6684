SELECT product, timestamp_hour - timestamp_hour % 86400000 AS timestamp_day,
       if(timestamp_hour < epoch_ms(TIMESTAMP '2025-03-10 00:00:00'), 'archive', 'raw') AS tier,
       count(*) AS row_count,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM master_activity
GROUP BY ALL
