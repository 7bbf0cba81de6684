SELECT topic, arrival_hour, count(*) AS line_count,
       count(*) FILTER (delay < 0) AS early_lines,
       count(*) FILTER (delay > 7200000) AS over_2h,
       count(*) FILTER (delay > 21600000) AS over_6h,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM (
    SELECT topic, floor(broker_ms / 3600000)::BIGINT * 3600000 AS arrival_hour,
           greatest(least(broker_ms::HUGEINT - ms, 9223372036854775807),
                    -9223372036854775808)::BIGINT AS delay
    FROM used_lines
)
GROUP BY topic, arrival_hour
