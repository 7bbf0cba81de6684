SELECT *, purchase_count / nullif(unique_visitors, 0) AS purchases_per_visitor,
       purchase_count / sum(purchase_count) OVER (PARTITION BY timestamp_hour) AS hour_share
FROM (
    SELECT product, timestamp_hour, count(*) FILTER (action = 'purchase') AS purchase_count,
           count(DISTINCT visitor) AS unique_visitors
    FROM master_activity
    GROUP BY ALL
)
WHERE purchase_count > 0
