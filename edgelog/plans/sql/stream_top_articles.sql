SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, url_path)::INT AS rank,
       url_path, count(*) AS count
FROM (SELECT time::DATE AS date, url_path FROM {{ timed_entries }} WHERE is_clean AND is_article)
GROUP BY date, url_path
QUALIFY rank <= 3
