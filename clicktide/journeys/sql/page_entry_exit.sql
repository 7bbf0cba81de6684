WITH marked AS (
    SELECT *, step = min(step) OVER s AS enters, step = max(step) OVER s AS leaves,
           bool_or(action = 'purchase') OVER s AS buys
    FROM session_records
    WINDOW s AS (PARTITION BY visitor, session)
)
SELECT page, count(*) AS hits, count(DISTINCT (visitor, session)) AS sessions,
       count(*) FILTER (enters) AS entries, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces,
       count(*) FILTER (enters AND buys) AS buying_entries,
       bounces / nullif(entries, 0) AS bounce_rate
FROM marked
GROUP BY page
