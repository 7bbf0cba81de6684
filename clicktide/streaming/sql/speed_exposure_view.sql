SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       coalesce(page_view_count // nullif(purchase_count, 0), 0) AS under_exposed
FROM used_lines
GROUP BY product, timestamp_hour
