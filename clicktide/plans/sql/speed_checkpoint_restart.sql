SELECT product, timestamp_hour,
       sum((action = 'page_view')::INT)
           FILTER (broker_ms < epoch_ms(TIMESTAMP '2025-03-18 20:30:00'))::BIGINT
           AS page_views_at_stop,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(*) AS master_rows
FROM used_lines
GROUP BY product, timestamp_hour
