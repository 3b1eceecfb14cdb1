SELECT url_path, count(*) AS requests, count(*) FILTER (hit) AS hits, avg(hit::INT) AS hit_ratio,
       coalesce(sum(response_bytes) FILTER (NOT hit), 0)::BIGINT AS miss_bytes,
       avg(response_duration_us) FILTER (NOT hit) AS mean_miss_us
FROM (SELECT *, regexp_matches(cache_state, '^[Hh][Ii][Tt]') AS hit FROM {{ spelled_out }})
WHERE cache_state IS NOT NULL
GROUP BY url_path
