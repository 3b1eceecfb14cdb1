SELECT date, url_path, count(*) AS requests,
       coalesce(sum(response_bytes), 0)::BIGINT AS response_bytes,
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (
    SELECT date, url_path, response_bytes, true AS stored FROM {{ spelled_out }}
    UNION ALL SELECT time::DATE, url_path, response_bytes, false FROM {{ timed_entries }}
)
WHERE date IS NOT NULL AND url_path IS NOT NULL
GROUP BY date, url_path
