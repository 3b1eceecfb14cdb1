SELECT *, this_week / nullif(last_week, 0) AS growth,
       row_number() OVER (ORDER BY this_week - last_week DESC, url_path) AS rank
FROM (
    SELECT url_path, count(*) FILTER (time > TIMESTAMPTZ '2024-01-24 00:00:00+00') AS this_week,
           count(*) - this_week AS last_week
    FROM {{ spelled_out }}
    WHERE is_clean AND is_article AND time > TIMESTAMPTZ '2024-01-17 00:00:00+00'
      AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY url_path
)
