WITH hourly AS (
    SELECT product, timestamp_hour, count(*) AS page_view_count
    FROM master_activity
    WHERE action = 'page_view' AND product IS NOT NULL
    GROUP BY ALL
),
baseline AS (
    SELECT h.product, h.timestamp_hour, h.page_view_count, coalesce(b.page_view_count, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 25)) AS back FROM hourly WHERE page_view_count >= 5) h
    LEFT JOIN hourly b
      ON b.product = h.product AND b.timestamp_hour = h.timestamp_hour::HUGEINT - back * 3600000
)
SELECT product, timestamp_hour, page_view_count,
       avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev,
       (page_view_count - avg(earlier)) / greatest(stddev_pop(earlier), 1) AS score
FROM baseline
GROUP BY product, timestamp_hour, page_view_count
HAVING 4 * page_view_count >= sum(earlier)
