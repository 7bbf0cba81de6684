WITH after_view AS (
    SELECT *, min(event_ms) FILTER (action = 'page_view') OVER w AS view_ms
    FROM session_records
    WHERE product <> ''
    WINDOW w AS (PARTITION BY visitor, session, product ORDER BY step)
    QUALIFY view_ms IS NOT NULL
),
after_cart AS (
    SELECT *, bool_or(action = 'add_to_cart') OVER w AS in_cart
    FROM after_view
    WINDOW w AS (PARTITION BY visitor, session, product ORDER BY step)
),
visits AS (
    SELECT product, bool_or(in_cart) AS in_cart,
           min(event_ms - view_ms) FILTER (in_cart AND action = 'purchase') AS wait_ms
    FROM after_cart
    GROUP BY visitor, session, product
)
SELECT product, count(*) AS viewed, count(*) FILTER (in_cart) AS carted,
       count(wait_ms) AS purchased, avg(wait_ms) AS mean_ms_to_purchase
FROM visits
GROUP BY product
