WITH buying AS (
    SELECT visitor, session, min(step) AS purchase_step
    FROM session_records
    WHERE action = 'purchase'
    GROUP BY ALL
),
steps AS (
    SELECT * FROM session_records JOIN buying USING (visitor, session)
    WHERE step < purchase_step AND page <> ''
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY visitor, session ORDER BY step)
),
paths AS (
    SELECT visitor, coalesce(array_to_string(list(page ORDER BY step)[-4:], '>'), '') AS path
    FROM buying LEFT JOIN steps USING (visitor, session)
    GROUP BY visitor, session
)
SELECT path, count(*) AS sessions, count(DISTINCT visitor) AS visitors,
       count(*) / (SELECT count(*) FROM buying) AS share
FROM paths
GROUP BY path
