SELECT visitor, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS hits,
       first(referrer ORDER BY step) AS referrer,
       first(page ORDER BY step) AS entry_page, last(page ORDER BY step) AS exit_page,
       count(DISTINCT product) FILTER (product <> '') AS products,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count
FROM session_records
GROUP BY visitor, session
