WITH marks AS (
    SELECT topic, kafka_partition,
           max(msg_offset) FILTER (broker_ms < epoch_ms(TIMESTAMP '2025-03-18 12:30')) AS built,
           max(msg_offset) FILTER (broker_ms < epoch_ms(TIMESTAMP '2025-03-18 20:30')) AS switched
    FROM inspected_messages
    GROUP BY topic, kafka_partition
),
hits AS (
    SELECT product, timestamp_hour, action, true AS in_batch, true AS seen FROM master_activity
    UNION ALL
    SELECT product, timestamp_hour, action, coalesce(msg_offset <= built, false),
           coalesce(msg_offset <= switched, false)
    FROM new_lines JOIN marks USING (topic, kafka_partition)
)
SELECT product, timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(*) FILTER (action = 'page_view' AND NOT in_batch) AS speed_page_views,
       if(bool_or(seen), count(*) FILTER (action = 'page_view' AND seen), NULL)
           AS page_views_before,
       page_views_before AS page_views_after
FROM hits
GROUP BY product, timestamp_hour
