SELECT count(*) AS article_views FROM {{ week }} WHERE is_article OR contains(path_lc, '/reading/')
