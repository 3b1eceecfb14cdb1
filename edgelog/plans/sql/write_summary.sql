SELECT report, rank AS row_no, label, date, status, client_asn, count
FROM (
    SELECT 'non_404_traffic' AS report, 1 AS rank, non_404_traffic AS count
    FROM {{ non_404_traffic }}
    UNION ALL BY NAME
    SELECT 'article_views' AS report, 1 AS rank, article_views AS count FROM {{ article_views }}
    UNION ALL BY NAME
    SELECT 'top_articles' AS report, top_articles AS label, * FROM {{ top_articles }}
    UNION ALL BY NAME
    SELECT 'top_articles_by_date' AS report, top_articles AS label, date, count,
           row_number() OVER (ORDER BY date DESC, daily.rank)::INT AS rank
    FROM {{ top_articles_by_date }} daily
    UNION ALL BY NAME
    SELECT 'top_pages' AS report, top_page AS label, * FROM {{ top_pages }}
    UNION ALL BY NAME
    SELECT 'top_referers' AS report, top_referer AS label, * FROM {{ top_referers }}
    UNION ALL BY NAME
    SELECT 'top_user_agents' AS report, top_agents AS label, * FROM {{ top_user_agents }}
    UNION ALL BY NAME
    SELECT 'top_errors' AS report, top_errors AS label, * FROM {{ top_errors }}
    UNION ALL BY NAME
    SELECT 'top_scanning_asns' AS report, asn_name AS label, * FROM {{ top_scanning_asns }}
)
