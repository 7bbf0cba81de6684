WITH cells AS (
    SELECT timestamp_hour - timestamp_hour % 86400000 AS timestamp_day,
           unnest(['referrer', 'action', 'prev_page', 'page', 'visitor', 'product']) AS field,
           unnest([referrer, action, prev_page, page, visitor, product]) AS content
    FROM master_activity
),
tops AS (
    SELECT timestamp_day, field, content AS top_value
    FROM cells
    WHERE content IS NOT NULL
    GROUP BY timestamp_day, field, content
    QUALIFY row_number() OVER (PARTITION BY timestamp_day, field
                               ORDER BY count(*) DESC, content) = 1
)
SELECT timestamp_day, field, count(*) AS row_count,
       count(*) FILTER (content IS NULL) AS null_rows,
       count(*) FILTER (content = '') AS empty_rows,
       count(*) FILTER (regexp_matches(content, '^[ \t\r\n]|[ \t\r\n]\z')) AS padded_rows,
       count(DISTINCT content) AS distinct_values,
       max(length(content))::INT AS max_length, top_value
FROM cells LEFT JOIN tops USING (timestamp_day, field)
GROUP BY ALL
