-- The clean requests of the last seven days.
SELECT * FROM {{ spelled_out }} WHERE is_clean AND time > TIMESTAMPTZ '2024-01-24 00:00:00+00'
