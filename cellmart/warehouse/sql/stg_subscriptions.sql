SELECT * EXCLUDE (subscription_status, _loaded_at, _source),
    coalesce(end_date, DATE '9999-12-31') AS effective_end_date,
    lower(subscription_status) AS subscription_status,
    effective_end_date >= DATE '2024-07-01' AS is_active,
    _loaded_at
FROM landed_subscriptions
WHERE subscription_id IS NOT NULL
