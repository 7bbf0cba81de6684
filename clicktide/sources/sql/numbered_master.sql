-- The master rows with the end of their offset range as a number.
SELECT *,
       CASE WHEN regexp_full_match(until_offset, '[+-]?[0-9]+')
            THEN try_cast(until_offset AS BIGINT) END AS until_number
FROM master_activity
