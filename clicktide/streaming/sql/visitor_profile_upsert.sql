SELECT visitor, min(timestamp_hour) AS first_hour, max(timestamp_hour) AS last_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM (
    SELECT visitor, timestamp_hour, action FROM master_activity
    UNION ALL
    SELECT visitor, timestamp_hour, action FROM new_lines
)
WHERE visitor <> ''
GROUP BY ALL
