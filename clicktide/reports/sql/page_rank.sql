WITH RECURSIVE clicks AS (
    SELECT prev_page, page, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY prev_page) AS share
    FROM master_activity
    WHERE referrer = 'Internal' AND prev_page <> '' AND page <> ''
    GROUP BY prev_page, page
),
nodes AS (SELECT page FROM clicks UNION SELECT prev_page FROM clicks),
-- A link of no weight from each page to itself keeps the pages that receive nothing.
links AS (SELECT prev_page, page, share FROM clicks UNION ALL SELECT page, page, 0 FROM nodes),
scores AS (
    SELECT 0 AS iteration, page, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, page,
           0.85 * received + (0.15 + 0.85 * (1 - sum(received) OVER ())) / count(*) OVER ()
    FROM (
        SELECT iteration, links.page, sum(score * share) AS received
        FROM scores JOIN links ON prev_page = scores.page
        WHERE iteration < 20
        GROUP BY ALL
    )
)
SELECT page, score, coalesce(sum(n), 0)::BIGINT AS clicks_in
FROM scores LEFT JOIN clicks USING (page)
WHERE iteration = 20
GROUP BY ALL
