-- Each scanning client with each scan path that it tried.
SELECT DISTINCT client_ip, url_path FROM {{ spelled_out }} WHERE is_scan AND client_ip IS NOT NULL
