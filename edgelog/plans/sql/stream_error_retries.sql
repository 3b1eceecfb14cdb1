SELECT e.object_name, e.entry_no, e.time AS failed_at,
       min(date_diff('second', e.time, s.time)) AS recovered_after_seconds
FROM {{ timed_entries }} e
LEFT JOIN {{ timed_entries }} s
    ON s.client_ip = e.client_ip AND s.url_path = e.url_path
   AND s.response_status BETWEEN 200 AND 399
   AND s.time > e.time AND s.time <= e.time + INTERVAL 60 SECOND
WHERE e.response_status BETWEEN 500 AND 599
GROUP BY ALL
