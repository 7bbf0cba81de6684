SELECT record_id,
       CASE WHEN refusal IS NULL THEN
           concat(event_ms, chr(9), referrer, chr(9), action, chr(9), prev_page, chr(9), visitor,
                  chr(9), page, chr(9), product, chr(10))
       END AS line,
       refusal
FROM (
    SELECT *,
           CASE WHEN regexp_matches(concat(referrer, action, prev_page, visitor, page, product),
                                    '[\t\r\n]') THEN 'separator'
                WHEN coalesce(product, '') = '' THEN 'no_product' END AS refusal
    FROM weblog_records
)
