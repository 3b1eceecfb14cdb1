WITH marked AS (
    SELECT *, (time - lag(time) OVER visits <= INTERVAL 1800 SECOND) IS NOT TRUE AS opens
    FROM {{ timed_entries }}
    WHERE is_clean
    WINDOW visits AS (PARTITION BY client_ip, user_agent ORDER BY time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY client_ip, user_agent ORDER BY time) AS nth
    FROM marked
)
SELECT client_ip, user_agent, min(time) AS started_at, max(time) AS ended_at, count(*) AS requests,
       sum(response_bytes)::BIGINT AS response_bytes
FROM numbered
GROUP BY client_ip, user_agent, nth
