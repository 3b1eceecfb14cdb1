WITH gaps AS (
    SELECT lag(time) OVER (ORDER BY time) AS gap_start, time AS gap_end
    FROM (SELECT DISTINCT time FROM {{ spelled_out }} WHERE contains(agent_lc, 'blackbox'))
)
SELECT gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds,
       count(id) AS other_requests
FROM gaps LEFT JOIN requests ON request_start_time > gap_start AND request_start_time < gap_end
WHERE gap_seconds > 1800
GROUP BY ALL
