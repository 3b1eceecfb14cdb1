WITH active AS (
    SELECT DISTINCT client_ip, date_trunc('week', date)::DATE AS week
    FROM {{ spelled_out }}
    WHERE is_clean AND is_article AND client_ip IS NOT NULL AND time IS NOT NULL
), cohorts AS (
    SELECT client_ip, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM active
    GROUP BY client_ip
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS readers,
       count(*) / min(size) AS retention
FROM active JOIN cohorts USING (client_ip)
GROUP BY ALL
