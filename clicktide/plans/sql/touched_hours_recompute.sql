WITH everything AS (
    SELECT product, timestamp_hour, action, visitor, false AS is_new FROM master_activity
    UNION ALL
    SELECT product, timestamp_hour, action, visitor, true FROM new_lines
)
SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors,
       CASE WHEN bool_and(is_new) THEN 'insert'
            WHEN count(*) FILTER (is_new AND action IN ('purchase', 'add_to_cart', 'page_view')) = 0
             AND count(DISTINCT visitor) = count(DISTINCT visitor) FILTER (NOT is_new) THEN 'same'
            ELSE 'update' END AS change
FROM everything
GROUP BY product, timestamp_hour
HAVING bool_or(is_new)
