WITH clients AS (
    SELECT client_ip, list(url_path ORDER BY url_path) AS targets
    FROM {{ scans }} GROUP BY client_ip HAVING count(*) >= 5
), members AS (
    SELECT client_ip, min(client_ip) OVER (PARTITION BY targets) AS "group" FROM clients
)
SELECT 'member' AS link, client_ip, "group", 1::DOUBLE AS similarity FROM members
UNION ALL
SELECT 'similar', client_b, client_a, similarity FROM {{ similar_scanners }}
WHERE client_a IN (SELECT "group" FROM members) AND client_b IN (SELECT "group" FROM members)
