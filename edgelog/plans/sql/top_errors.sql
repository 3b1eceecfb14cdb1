SELECT row_number() OVER (ORDER BY count(*) DESC, status, url_path)::INT AS rank,
       status, left(url_path, 69) AS top_errors, count(*) AS count
FROM {{ week }}
WHERE status >= 400 AND NOT starts_with(path_lc, '/wp') AND NOT ends_with(path_lc, '.php')
GROUP BY status, url_path
QUALIFY rank <= 20
