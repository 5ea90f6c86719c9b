SELECT * FROM landed_plans
UNION ALL
SELECT * EXCLUDE (created_at), TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source
FROM service_plans AS p
WHERE NOT EXISTS (
    SELECT * FROM landed_plans AS l
    WHERE lower(trim(l.plan_name, ' ')) = lower(trim(p.plan_name, ' '))
)
QUALIFY plan_id = min(plan_id) OVER (PARTITION BY lower(trim(plan_name, ' ')))
