SELECT h.product, h.timestamp_hour,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors
FROM (SELECT DISTINCT product, timestamp_hour FROM master_activity) h
JOIN master_activity a
  ON a.product = h.product
 AND a.timestamp_hour BETWEEN h.timestamp_hour::HUGEINT - 21600000 AND h.timestamp_hour
GROUP BY ALL
