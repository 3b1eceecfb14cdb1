WITH served AS (
    SELECT url_path, max(time) AS last_served FROM {{ spelled_out }} WHERE status = 200 GROUP BY ALL
)
SELECT referer, url_path, count(*) AS requests, count(DISTINCT client_ip) AS clients,
       max(time) AS last_seen, is_internal AS internal, last_served
FROM {{ spelled_out }} LEFT JOIN served USING (url_path)
WHERE status = 404 AND url_path IS NOT NULL AND referer <> ''
GROUP BY ALL
