SELECT * FROM {{ denormalize_requests }}
WHERE id IN (SELECT id FROM {{ spelled_out }} WHERE NOT is_probe)
