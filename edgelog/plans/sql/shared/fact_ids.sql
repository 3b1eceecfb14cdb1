-- The five ids that every request holds.
SELECT unnest(['client_ips', 'paths', 'referers', 'user_agents', 'autonomous_systems'])
           AS table_name,
       unnest([client_ip, url_path, referer, user_agent, asn]) AS id, request_start_time AS time
FROM requests
