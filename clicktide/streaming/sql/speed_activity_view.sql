SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM used_lines
GROUP BY ALL
