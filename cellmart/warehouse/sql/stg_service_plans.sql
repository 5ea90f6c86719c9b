SELECT * EXCLUDE (_loaded_at, _source) REPLACE (
        trim(plan_name, ' ') AS plan_name,
        lower(plan_type) AS plan_type,
        nullif(call_minutes_limit, -1) AS call_minutes_limit,
        nullif(sms_limit, -1) AS sms_limit
    ),
    if(monthly_fee < 15, 'Basic', if(monthly_fee < 35, 'Standard', 'Premium')) AS plan_tier,
    _loaded_at
FROM landed_plans
