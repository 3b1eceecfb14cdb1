SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, url_path)::INT AS rank,
       left(url_path, 69) AS top_articles, count(*) AS count
FROM {{ week }}
WHERE is_article
GROUP BY date, url_path
QUALIFY rank <= 3
