WITH reads AS (
    SELECT client_ip, url_path
    FROM {{ spelled_out }}
    WHERE is_clean AND is_article
    GROUP BY client_ip, url_path
    QUALIFY count(*) OVER (PARTITION BY client_ip) <= 100
)
SELECT a.url_path,
       row_number() OVER (PARTITION BY a.url_path ORDER BY count(*) DESC, b.url_path)::INT AS rank,
       b.url_path AS related_path, count(*) AS shared_readers
FROM reads a JOIN reads b ON a.client_ip = b.client_ip AND a.url_path <> b.url_path
GROUP BY a.url_path, b.url_path
HAVING count(*) >= 2
QUALIFY rank <= 5
