SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, count(*) AS requests,
       count(*) FILTER (response_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (regexp_matches(cache_state, '^[Hh][Ii][Tt]')) AS cache_hits,
       sum(response_bytes)::BIGINT AS response_bytes, max(response_duration_us) AS max_duration_us
FROM {{ timed_entries }}
GROUP BY ALL
