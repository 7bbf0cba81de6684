WITH crawlers AS (
    SELECT visitor, true AS crawler
    FROM master_activity
    WHERE visitor <> ''
    GROUP BY visitor
    HAVING count(DISTINCT timestamp_hour) >= 24
       AND count(*) FILTER (action IN ('add_to_cart', 'purchase')) = 0
)
SELECT product, timestamp_hour, count(crawler) AS removed_rows,
       count(*) FILTER (crawler IS NULL AND action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) FILTER (crawler IS NULL) AS unique_visitors,
       count(crawler) = count(*) AS dropped
FROM master_activity LEFT JOIN crawlers USING (visitor)
GROUP BY product, timestamp_hour
HAVING count(crawler) > 0
