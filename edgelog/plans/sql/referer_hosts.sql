WITH sent AS (
    SELECT regexp_extract(referer_lc, '^https?://([^/?#:]*)', 1) AS host, url_path, client_ip
    FROM {{ spelled_out }}
    WHERE is_clean AND NOT is_internal AND host <> ''
), best AS (
    SELECT host, url_path AS top_path, count(*) AS hits
    FROM sent
    WHERE url_path IS NOT NULL
    GROUP BY host, url_path
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY hits DESC, url_path) = 1
)
SELECT host, count(*) AS requests, count(DISTINCT client_ip) AS clients, top_path,
       coalesce(hits, 0) AS top_path_requests
FROM sent LEFT JOIN best USING (host)
GROUP BY ALL
