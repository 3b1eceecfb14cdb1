SELECT date,
       CASE WHEN user_agent IS NULL THEN 'no_agent' WHEN is_probe THEN 'monitoring'
            WHEN status IS NULL THEN 'no_status' WHEN status = 404 THEN 'not_found'
            WHEN is_clean THEN 'clean' ELSE 'spoofed' END AS traffic_class,
       count(*) AS requests, count(DISTINCT client_ip) AS clients,
       coalesce(sum(response_bytes), 0)::BIGINT AS response_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM {{ spelled_out }}
GROUP BY date, traffic_class
