WITH clicks AS (
    SELECT prev_page, page, count(*) AS click_count,
           count(DISTINCT visitor) FILTER (visitor <> '') AS visitors
    FROM master_activity
    WHERE referrer = 'Internal' AND prev_page <> '' AND page <> ''
    GROUP BY ALL
)
SELECT c.*, c.click_count / sum(c.click_count) OVER (PARTITION BY c.prev_page) AS probability,
       coalesce(r.click_count, 0) AS reverse_count
FROM clicks c LEFT JOIN clicks r ON r.prev_page = c.page AND r.page = c.prev_page
