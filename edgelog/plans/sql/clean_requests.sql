SELECT id, status, time, url_path, user_agent FROM {{ spelled_out }} WHERE is_clean
