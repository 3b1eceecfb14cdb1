SELECT row_number() OVER (ORDER BY count(*) DESC, url_path)::INT AS rank,
       left(url_path, 69) AS top_page, count(*) AS count
FROM {{ week }}
WHERE ends_with(url_path, '/')
GROUP BY url_path
QUALIFY rank <= 20
