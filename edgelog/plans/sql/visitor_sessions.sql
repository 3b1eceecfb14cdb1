WITH marked AS (
    SELECT *, (time - lag(time) OVER visits <= INTERVAL 1800 SECOND) IS NOT TRUE AS opens
    FROM {{ spelled_out }}
    WHERE is_clean AND client_ip IS NOT NULL AND time IS NOT NULL
    WINDOW visits AS (PARTITION BY client_ip ORDER BY time, id)
)
SELECT client_ip, min(time) AS started_at, max(time) AS ended_at, count(*) AS requests,
       count(*) FILTER (url_path LIKE '%/') AS pages,
       first(url_path ORDER BY time, id) AS entry_path,
       last(url_path ORDER BY time, id) AS exit_path
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY client_ip ORDER BY time, id) AS nth FROM marked)
GROUP BY client_ip, nth
