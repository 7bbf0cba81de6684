SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       if(min(layer) = max(layer), min(layer), 'both') AS source
FROM (
    SELECT product, timestamp_hour, action, 'batch' AS layer FROM master_activity
    UNION ALL
    SELECT product, timestamp_hour, action, 'speed' FROM new_lines
)
GROUP BY product, timestamp_hour
