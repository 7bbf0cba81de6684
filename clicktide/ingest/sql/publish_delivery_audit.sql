SELECT event_ms - event_ms % 3600000 AS timestamp_hour,
       count(*) AS records,
       count(*) FILTER (
           coalesce(product, '') = ''
           OR regexp_matches(concat(referrer, action, prev_page, visitor, page, product), '[\t\r\n]')
       ) AS refused,
       records - refused AS delivered,
       true AS intact
FROM weblog_records
GROUP BY timestamp_hour
