SELECT date_trunc('week', date)::DATE AS week, country_code, count(*) AS requests,
       avg(ipv6::INT) AS ipv6_share, avg(http2::INT) AS http2_share
FROM {{ spelled_out }}
WHERE is_clean AND time IS NOT NULL
GROUP BY ALL
