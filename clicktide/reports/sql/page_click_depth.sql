WITH RECURSIVE clicks AS (
    SELECT DISTINCT prev_page, page FROM master_activity
    WHERE referrer = 'Internal' AND prev_page <> '' AND page <> ''
),
reached(page, depth, via_page) USING KEY (page) AS (
    SELECT 'Page-0', 0, NULL::VARCHAR
    UNION ALL
    SELECT clicks.page, depth + 1, min(prev_page)
    FROM reached JOIN clicks ON prev_page = reached.page
    WHERE clicks.page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY ALL
),
known AS (SELECT page FROM master_activity WHERE page <> '' UNION SELECT prev_page FROM clicks)
SELECT page, depth, via_page FROM known FULL JOIN reached USING (page)
