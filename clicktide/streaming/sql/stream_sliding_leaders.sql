WITH views AS (
    SELECT (broker_ms // 900000 - unnest(range(4))) * 900000 AS window_start_ms, product
    FROM used_lines
    WHERE action = 'page_view'
)
SELECT window_start_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, product)::INT
           AS place,
       product, count(*) AS page_view_count
FROM views
GROUP BY window_start_ms, product
QUALIFY place <= 5
