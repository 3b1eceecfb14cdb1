SELECT object_name, entry_no,
       CASE WHEN contains(e.client_ip, ':')
            THEN (SELECT min(id) FROM client_ips c WHERE c.ipv6 = e.client_ip)
            ELSE (SELECT min(id) FROM client_ips c WHERE c.ipv4 = e.client_ip) END AS client_ip,
       (SELECT min(id) FROM paths p WHERE p.path = e.url_path) AS url_path,
       (SELECT min(id) FROM referers f WHERE f.referer = e.referer) AS referer,
       (SELECT min(id) FROM user_agents u WHERE u.user_agent = e.user_agent) AS user_agent,
       asn, response_status, request_start_time
FROM log_entries e
