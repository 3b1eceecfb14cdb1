SELECT table_name, id, count(*) AS facts
FROM {{ fact_ids }} JOIN {{ dimension_ids }} USING (table_name, id)
WHERE table_name <> 'autonomous_systems'
  AND (time IS NULL OR time >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
GROUP BY ALL
