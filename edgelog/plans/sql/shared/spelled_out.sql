-- Every request with its texts, and the tests on them. Only ASCII letters are lowered.
WITH joined AS (
    SELECT r.* EXCLUDE (url_path, referer, user_agent),
           r.response_status AS status, r.request_start_time AS time,
           r.request_start_time::DATE AS date, r.url_path AS path_id,
           p.path AS url_path, f.referer, u.user_agent, n.name AS asn_name,
           translate(p.path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path_lc,
           translate(f.referer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS referer_lc,
           translate(u.user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS agent_lc
    FROM requests r
    LEFT JOIN paths p ON p.id = r.url_path
    LEFT JOIN referers f ON f.id = r.referer
    LEFT JOIN user_agents u ON u.id = r.user_agent
    LEFT JOIN autonomous_systems n ON n.asn = r.asn
)
SELECT *,
       agent_lc LIKE '%blackbox%' OR agent_lc LIKE '%lychee%' AS is_probe,
       NOT is_probe AND status <> 404 AND agent_lc NOT LIKE 'mozlila%' AS is_clean,
       path_lc LIKE '%/writing/%/' OR (path_lc LIKE '%/reading/%' AND path_lc NOT LIKE '%.xml')
           AS is_article,
       path_lc LIKE '%.php' OR path_lc LIKE '/wp-%' AS is_scan,
       contains(referer_lc, 'blog.example.org') AS is_internal
FROM joined
