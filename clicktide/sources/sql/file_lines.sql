-- The activities in the newest upload of each log file.
WITH newest AS (
    SELECT * FROM weblog_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_ts DESC) = 1
),
lines AS (
    SELECT file_name,
           unnest(string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n')) AS line
    FROM newest
),
fields AS (
    SELECT file_name, f, try_cast(f[1] AS BIGINT) AS ms
    FROM (SELECT file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM lines)
    WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
)
SELECT file_name, ms - ms % 3600000 AS timestamp_hour, f[2] AS referrer, f[3] AS action,
       f[4] AS prev_page, f[6] AS page, f[5] AS visitor, f[7] AS product
FROM fields
WHERE ms IS NOT NULL
