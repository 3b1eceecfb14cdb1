WITH marked AS (
    SELECT date_trunc('hour', time) AS hour, status BETWEEN 500 AND 599 AS failed, client_ip
    FROM {{ spelled_out }}
    WHERE time IS NOT NULL
), failing AS (
    SELECT hour, epoch(hour) - 3600 * row_number() OVER (ORDER BY hour) AS run
    FROM marked
    GROUP BY hour
    HAVING count(*) FILTER (failed) >= 2 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS requests,
       count(*) FILTER (failed) AS errors, count(DISTINCT client_ip) FILTER (failed) AS clients_hit
FROM marked JOIN failing USING (hour)
GROUP BY run
