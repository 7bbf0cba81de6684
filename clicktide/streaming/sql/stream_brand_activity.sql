SELECT if(p.product IS NULL, '(unlisted)', coalesce(p.brand, '(no brand)')) AS brand,
       timestamp_hour, count(*) AS hits,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM used_lines l LEFT JOIN (SELECT DISTINCT * FROM product_list) p ON p.product = l.product
GROUP BY 1, 2
