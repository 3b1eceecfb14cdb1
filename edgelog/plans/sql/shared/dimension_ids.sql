-- The id of every dimension row.
SELECT 'client_ips' AS table_name, id FROM client_ips
UNION ALL SELECT 'paths', id FROM paths
UNION ALL SELECT 'referers', id FROM referers
UNION ALL SELECT 'user_agents', id FROM user_agents
UNION ALL SELECT 'autonomous_systems', asn FROM autonomous_systems
