WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers
    FROM (SELECT DISTINCT visitor, product FROM master_activity
          WHERE action = 'purchase' AND visitor <> '' AND product <> '')
)
SELECT a.product AS product_a, b.product AS product_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS common_buyers,
       count(*) * (SELECT count(DISTINCT visitor) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.visitor = b.visitor AND a.product < b.product
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
