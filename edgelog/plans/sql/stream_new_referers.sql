SELECT referer, min(time) AS first_seen, first(url_path ORDER BY time, url_path) AS first_path,
       count(*) AS requests
FROM {{ timed_entries }} ANTI JOIN referers USING (referer)
WHERE referer <> '' AND NOT contains(
    translate(referer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'blog.example.org')
GROUP BY referer
