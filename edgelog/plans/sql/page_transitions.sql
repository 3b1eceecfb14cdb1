WITH steps AS (
    SELECT url_path AS from_path, lead(url_path) OVER views AS to_path,
           date_diff('second', time, lead(time) OVER views) AS seconds
    FROM {{ spelled_out }}
    WHERE is_clean AND url_path LIKE '%/' AND client_ip IS NOT NULL AND time IS NOT NULL
    WINDOW views AS (PARTITION BY client_ip ORDER BY time, id)
)
SELECT from_path, to_path, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share, avg(seconds) AS mean_seconds
FROM steps
WHERE seconds <= 1800 AND from_path <> to_path
GROUP BY from_path, to_path
