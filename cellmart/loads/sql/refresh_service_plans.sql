SELECT * EXCLUDE (created_at), TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source
FROM service_plans
UNION ALL
SELECT * FROM landed_plans WHERE NOT EXISTS (SELECT * FROM service_plans)
