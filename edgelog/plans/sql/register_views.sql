WITH views AS (
    SELECT 'reqs' AS view_name, * FROM {{ spelled_out }}
    UNION ALL SELECT 'alltime_allreq', * FROM {{ spelled_out }} WHERE NOT is_probe
    UNION ALL SELECT 'alltime', * FROM {{ spelled_out }} WHERE is_clean
    UNION ALL SELECT 'r', * FROM {{ week }}
    UNION ALL SELECT 'recent_articles', * FROM {{ week }} WHERE is_article
)
SELECT view_name, date, count(*) AS requests, count(DISTINCT url_path) AS paths,
       count(DISTINCT referer) AS referers, count(DISTINCT asn_name) AS asn_names
FROM views
GROUP BY view_name, date
