WITH hourly AS (
    SELECT product, timestamp_hour,
           count(*) FILTER (action = 'purchase') AS purchase_count,
           count(*) FILTER (action = 'page_view') AS page_view_count,
           coalesce(page_view_count // nullif(purchase_count, 0), 0) AS under_exposed
    FROM master_activity
    WHERE product IS NOT NULL
    GROUP BY product, timestamp_hour
)
SELECT *,
       coalesce(sum(page_view_count) OVER p // nullif(sum(purchase_count) OVER p, 0), 0)::BIGINT
           AS overall_under_exposed,
       CASE WHEN purchase_count > 0 THEN rank() OVER h END::INT AS exposure_rank
FROM hourly
WINDOW p AS (PARTITION BY product),
       h AS (PARTITION BY timestamp_hour, purchase_count > 0 ORDER BY under_exposed)
