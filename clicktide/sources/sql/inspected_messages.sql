-- Every message with its fields `f`, their number, and its time `ms` if that is an integer.
SELECT *,
       CASE WHEN line = '' THEN 0 ELSE len(f) END AS field_count,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ms
FROM (
    SELECT *, string_split(line, chr(9)) AS f
    FROM (
        SELECT *, epoch_ms(broker_ts) AS broker_ms,
               rtrim(regexp_replace(coalesce(msg_value, ''), '\n\z', ''), chr(9)) AS line
        FROM weblog_messages
    )
)
