SELECT id, status, client_ip, ipv6, http2, asn AS client_asn, asn_name, cache_state,
       response_bytes AS size, time, response_duration_us / 1e6 AS duration,
       url_path, referer, user_agent, date
FROM {{ spelled_out }}
