SELECT * FROM landed_usage
UNION ALL
SELECT * EXCLUDE (created_at), TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source
FROM service_usage ANTI JOIN landed_usage USING (usage_id)
WHERE created_at >= TIMESTAMP '2024-06-30'
