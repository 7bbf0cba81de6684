WITH RECURSIVE shopped AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS shoppers
    FROM (SELECT DISTINCT visitor, product FROM master_activity
          WHERE action IN ('add_to_cart', 'purchase') AND visitor <> '' AND product <> '')
),
linked AS (
    SELECT a.product, b.product AS other
    FROM shopped a JOIN shopped b ON a.visitor = b.visitor AND a.product <> b.product
    GROUP BY a.product, b.product, a.shoppers, b.shoppers
    HAVING count(*) >= 2 AND 10 * count(*) >= a.shoppers + b.shoppers - count(*)
),
kin AS (
    SELECT product, product AS member FROM shopped
    UNION
    SELECT kin.product, other FROM kin JOIN linked ON linked.product = member
)
SELECT product, min(member) AS family, count(*) AS family_size,
       (SELECT count(*) FROM linked WHERE linked.product = kin.product) AS links
FROM kin
GROUP BY product
