WITH stored AS {{ dimension_ids }}, held AS {{ fact_ids }}, tagged AS (
    SELECT table_name, 'row' AS tag FROM stored
    UNION ALL SELECT table_name, 'unused' FROM stored ANTI JOIN held USING (table_name, id)
    UNION ALL SELECT table_name, 'matched' FROM held SEMI JOIN stored USING (table_name, id)
    UNION ALL SELECT table_name, if(id IS NULL, 'null', 'dangling')
              FROM held ANTI JOIN stored USING (table_name, id)
    UNION ALL
    SELECT unnest(['client_ips', 'paths', 'referers', 'user_agents', 'autonomous_systems']), ''
)
SELECT table_name, count(*) FILTER (tag = 'row') AS dimension_rows,
       count(*) FILTER (tag = 'unused') AS unused_rows,
       count(*) FILTER (tag = 'null') AS null_references,
       count(*) FILTER (tag = 'dangling') AS dangling_references,
       count(*) FILTER (tag = 'matched') AS matched_references
FROM tagged
GROUP BY table_name
