SELECT id, time, date, client_ip, url_path FROM {{ week }} WHERE is_article
