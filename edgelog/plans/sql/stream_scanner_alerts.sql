WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(unnest([0, 5])) AS window_start,
           client_ip, asn
    FROM {{ timed_entries }}
    WHERE is_scan
)
SELECT window_start, client_ip, asn, count(*) AS scan_requests, name AS asn_name, droplist
FROM windows LEFT JOIN autonomous_systems USING (asn)
GROUP BY ALL
HAVING count(*) >= 5
