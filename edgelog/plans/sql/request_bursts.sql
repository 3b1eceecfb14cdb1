WITH loads AS (
    SELECT client_ip, time,
           count(*) OVER (PARTITION BY client_ip ORDER BY epoch(time) RANGE 59 PRECEDING) AS burst
    FROM {{ spelled_out }}
    WHERE client_ip IS NOT NULL AND time IS NOT NULL
)
SELECT client_ip, count(*) AS requests, count(*) FILTER (burst > 10) AS over_limit,
       max(burst) AS peak_load, first(time ORDER BY burst DESC, time) AS peak_at
FROM loads
GROUP BY client_ip
HAVING max(burst) > 10
