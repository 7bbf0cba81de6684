WITH sessions AS (
    SELECT min(event_ms) AS start_ms, max(event_ms)::HUGEINT + 1800000 AS close_ms
    FROM session_records
    GROUP BY visitor, session
),
starts AS (
    SELECT start_ms, count(*) AS n,
           (SELECT count(*) FROM sessions o
            WHERE o.start_ms <= s.start_ms AND s.start_ms < o.close_ms) AS open_sessions
    FROM sessions s
    GROUP BY start_ms
)
SELECT start_ms - start_ms % 3600000 AS timestamp_hour, sum(n)::BIGINT AS started,
       max(open_sessions) AS peak_sessions,
       first(start_ms ORDER BY open_sessions DESC, start_ms) AS peak_ms
FROM starts
GROUP BY 1
