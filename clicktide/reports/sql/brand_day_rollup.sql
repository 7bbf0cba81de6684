SELECT ['brand_day', 'brand', 'day', 'total'][grouping(brand, timestamp_day) + 1] AS level,
       brand, timestamp_day,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors
FROM (SELECT *, timestamp_hour - timestamp_hour % 86400000 AS timestamp_day FROM master_activity)
LEFT JOIN (SELECT DISTINCT product, brand FROM product_list) USING (product)
GROUP BY CUBE (brand, timestamp_day)
HAVING count(*) > 0
