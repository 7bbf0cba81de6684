WITH usual AS (
    SELECT product, timestamp_hour // 3600000 % 24 AS hour_of_day, count(*) / 14 AS mean
    FROM master_activity
    WHERE action = 'page_view'
      AND timestamp_hour >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00')
      AND timestamp_hour < epoch_ms(TIMESTAMP '2025-03-17 00:00:00')
    GROUP BY ALL
),
running AS (
    SELECT *, (timestamp_hour // 3600000 % 24 + 24) % 24 AS hour_of_day,
           count(*) OVER (PARTITION BY product, timestamp_hour ORDER BY broker_ms) AS so_far
    FROM used_lines
    WHERE action = 'page_view'
)
SELECT product, timestamp_hour, coalesce(mean, 0) AS usual_views, min(broker_ms) AS alert_ms
FROM running LEFT JOIN usual USING (product, hour_of_day)
WHERE so_far >= 5 AND so_far > 4 * coalesce(mean, 0)
GROUP BY ALL
