SELECT midnight::DATE AS as_of,
       row_number() OVER (PARTITION BY midnight ORDER BY count(*) DESC, url_path)::INT AS rank,
       url_path, count(*) AS count,
       (sum(count(*)) OVER (PARTITION BY midnight))::BIGINT AS week_total
FROM generate_series(TIMESTAMPTZ '2023-12-11 00:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00',
                     INTERVAL 24 HOUR) days(midnight)
JOIN {{ spelled_out }} ON time > midnight - INTERVAL 168 HOUR AND time <= midnight
WHERE is_clean AND is_article
GROUP BY midnight, url_path
QUALIFY rank <= 20
