-- Followed links between two different pages of the site.
SELECT referer[25:] AS src, url_path AS dst, count(*) AS clicks
FROM {{ spelled_out }}
WHERE status IN (200, 304) AND url_path LIKE '%/' AND referer LIKE '%/'
  AND starts_with(referer, 'https://blog.example.org/') AND referer[25:] <> url_path
GROUP BY ALL
