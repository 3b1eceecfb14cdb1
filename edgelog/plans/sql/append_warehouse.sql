WITH stored(table_name, value) AS (
    SELECT 'client_ips', unnest([ipv4, ipv6]) FROM client_ips
    UNION ALL SELECT 'paths', path FROM paths
    UNION ALL SELECT 'referers', referer FROM referers
    UNION ALL SELECT 'user_agents', user_agent FROM user_agents
    UNION ALL SELECT 'autonomous_systems', asn::VARCHAR FROM autonomous_systems
), offered(table_name, value) AS (
    SELECT 'requests', entry_no || ' ' || object_name FROM log_entries
    UNION SELECT 'client_ips', client_ip FROM log_entries
    UNION SELECT 'paths', url_path FROM log_entries
    UNION SELECT 'referers', referer FROM log_entries
    UNION SELECT 'user_agents', user_agent FROM log_entries
    UNION SELECT 'autonomous_systems', asn::VARCHAR FROM log_entries
), tagged AS (
    SELECT table_name, 'stored' AS tag FROM {{ dimension_ids }}
    UNION ALL SELECT 'requests', 'stored' FROM requests
    UNION ALL SELECT table_name, 'used' FROM offered
    UNION ALL SELECT table_name, 'added' FROM offered ANTI JOIN stored USING (table_name, value)
)
SELECT table_name, count(*) FILTER (tag = 'stored') AS rows_before,
       count(*) FILTER (tag <> 'used') AS rows_after, rows_after AS distinct_ids,
       count(*) FILTER (tag = 'used') AS rows_used
FROM unnest(['requests', 'client_ips', 'paths', 'referers', 'user_agents', 'autonomous_systems'])
    AS tables(table_name)
LEFT JOIN tagged USING (table_name)
GROUP BY table_name
