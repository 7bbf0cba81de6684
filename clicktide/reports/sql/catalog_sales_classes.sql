WITH totals AS (
    SELECT product,
           count(*) FILTER (action = 'purchase') AS purchase_count,
           count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
           count(*) FILTER (action = 'page_view') AS page_view_count,
           max(timestamp_hour) AS last_hour
    FROM (SELECT DISTINCT product FROM product_list) LEFT JOIN master_activity USING (product)
    GROUP BY ALL
),
cumulative AS (
    SELECT *,
           (sum(purchase_count) OVER (ORDER BY purchase_count DESC, product)
            - purchase_count)::BIGINT AS purchases_before
    FROM totals
)
SELECT *,
       CASE WHEN last_hour IS NULL THEN 'unseen'
            WHEN purchase_count = 0 THEN 'unsold'
            WHEN 100 * purchases_before < 80 * sum(purchase_count) OVER () THEN 'A'
            WHEN 100 * purchases_before < 95 * sum(purchase_count) OVER () THEN 'B'
            ELSE 'C' END AS sales_class
FROM cumulative
