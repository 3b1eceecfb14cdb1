SELECT level, country_code, asn, name AS asn_name, requests, clients, response_bytes
FROM (
    SELECT CASE grouping(country_code, asn) WHEN 0 THEN 'network' WHEN 1 THEN 'country'
                ELSE 'total' END AS level,
           country_code, asn, count(*) AS requests, count(DISTINCT client_ip) AS clients,
           coalesce(sum(response_bytes), 0)::BIGINT AS response_bytes
    FROM requests
    GROUP BY ROLLUP (country_code, asn)
)
LEFT JOIN autonomous_systems USING (asn)
