SELECT row_number() OVER (ORDER BY count(*) DESC, url_path)::INT AS rank,
       left(url_path, 69) AS top_articles, count(*) AS count
FROM {{ week }}
WHERE is_article
GROUP BY url_path
QUALIFY rank <= 20
