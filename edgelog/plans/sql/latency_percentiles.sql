SELECT date, cache_state, len(sorted) AS requests,
       sorted[ceil(0.50 * len(sorted))::BIGINT] AS p50_us,
       sorted[ceil(0.95 * len(sorted))::BIGINT] AS p95_us,
       sorted[ceil(0.99 * len(sorted))::BIGINT] AS p99_us, sorted[-1] AS max_us
FROM (
    SELECT date, cache_state, list_sort(list(response_duration_us)) AS sorted
    FROM {{ spelled_out }}
    WHERE response_duration_us IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
)
