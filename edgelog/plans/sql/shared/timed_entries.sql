-- Decoded entries that have a time, and the tests on them. Only ASCII letters are lowered.
SELECT *, request_start_time AS time,
       translate(url_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path_lc,
       translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS agent_lc,
       response_status <> 404 AND NOT regexp_matches(agent_lc, 'blackbox|lychee|^mozlila')
           AS is_clean,
       path_lc LIKE '%/writing/%/' OR (path_lc LIKE '%/reading/%' AND path_lc NOT LIKE '%.xml')
           AS is_article,
       path_lc LIKE '%.php' OR path_lc LIKE '/wp-%' AS is_scan
FROM log_entries
WHERE request_start_time IS NOT NULL
