SELECT coalesce(md5(CAST(plan_id AS VARCHAR)), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS plan_key,
    * EXCLUDE (_loaded_at)
FROM ${stg_service_plans}
