SELECT product, timestamp_hour,
       count(*) FILTER (NOT aside AND action = 'purchase') AS purchase_count,
       count(*) FILTER (NOT aside AND action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (NOT aside AND action = 'page_view') AS page_view_count,
       count(*) FILTER (aside) AS set_aside_rows
FROM (
    SELECT *, broker_ms - 10800000 >= timestamp_hour OR ms > broker_ms + 7200000 AS aside
    FROM used_lines
)
GROUP BY ALL
