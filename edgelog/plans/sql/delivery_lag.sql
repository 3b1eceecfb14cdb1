WITH lags AS (
    SELECT *, date_trunc('hour', time) AS hour_start,
           date_diff('second', time, delivered_at) AS seconds
    FROM {{ timed_entries }}
)
SELECT hour_start, count(*) AS entries, count(DISTINCT object_name) AS files,
       count(*) FILTER (seconds > 3600) AS late_entries,
       list(seconds ORDER BY seconds)[ceil(0.95 * count(*))::BIGINT] AS p95_lag_seconds,
       max(delivered_at) AS complete_at
FROM lags
GROUP BY hour_start
