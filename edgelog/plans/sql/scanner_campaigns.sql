WITH RECURSIVE scans AS {{ scans }}, rare AS (
    SELECT * FROM scans QUALIFY count(*) OVER (PARTITION BY url_path) <= 20
), reach AS (
    SELECT client_ip, client_ip AS other FROM scans
    UNION
    SELECT reach.client_ip, b.client_ip
    FROM reach JOIN rare a ON a.client_ip = reach.other JOIN rare b ON b.url_path = a.url_path
)
SELECT client_ip, min(other) AS campaign, count(*) AS campaign_size FROM reach GROUP BY client_ip
