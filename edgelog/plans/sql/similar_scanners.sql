WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY client_ip) AS size FROM {{ scans }} QUALIFY size >= 5
)
SELECT a.client_ip AS client_a, b.client_ip AS client_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM targets a JOIN targets b ON a.url_path = b.url_path AND a.client_ip < b.client_ip
GROUP BY a.client_ip, b.client_ip, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
