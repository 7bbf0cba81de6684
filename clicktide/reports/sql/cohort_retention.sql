WITH visits AS (
    SELECT *, min(visit_day) OVER (PARTITION BY visitor) AS cohort_day
    FROM (SELECT *, timestamp_hour - timestamp_hour % 86400000 AS visit_day FROM master_activity)
    WHERE visitor <> ''
),
cohorts AS (SELECT cohort_day, count(DISTINCT visitor) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_day, visit_day // 86400000 - cohort_day // 86400000 AS day_number, cohort_size,
       count(DISTINCT visitor) AS active_visitors,
       count(DISTINCT visitor) FILTER (action = 'purchase') AS buyers,
       count(DISTINCT visitor) / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_day)
GROUP BY 1, 2, 3
