WITH spellings AS (
    SELECT *, lower(nfc_normalize(trim(spelling, E' \t\r\n'))) AS loose
    FROM (
        SELECT 'product' AS field, product AS spelling, timestamp_hour FROM master_activity
        UNION ALL SELECT 'referrer', referrer, timestamp_hour FROM master_activity
        UNION ALL SELECT 'product', product, NULL FROM product_list
        UNION ALL SELECT 'referrer', referrer, NULL FROM referrer_list
    )
),
listed AS (SELECT * FROM spellings WHERE timestamp_hour IS NULL),
suggestions AS (SELECT field, loose, min(spelling) AS suggestion FROM listed GROUP BY ALL)
SELECT field, spelling AS logged_value, count(*) AS row_count,
       min(timestamp_hour) AS first_hour, max(timestamp_hour) AS last_hour, suggestion
FROM spellings ANTI JOIN listed USING (field, spelling) LEFT JOIN suggestions USING (field, loose)
WHERE spelling <> ''
GROUP BY ALL
