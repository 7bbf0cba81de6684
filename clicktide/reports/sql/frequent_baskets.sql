WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY visitor, timestamp_hour // 86400000) AS basket,
           product
    FROM master_activity
    WHERE action IN ('add_to_cart', 'purchase') AND visitor <> '' AND product <> ''
),
subsets AS (
    SELECT basket, [product] AS products FROM contents
    UNION ALL
    SELECT basket, list_append(products, product)
    FROM subsets JOIN contents USING (basket)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= 3
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT basket) FROM contents) AS support
FROM subsets
WHERE len(products) >= 2
GROUP BY products
