-- Usage on known plans, with floored measures and its utilisation.
SELECT u.customer_id, s.customer_id AS holder_id, subscription_id, plan_id, data_limit_gb,
    usage_date,
    CAST(date_trunc('month', usage_date) AS DATE) AS month_start,
    greatest(data_used_gb, 0) AS gb,
    greatest(call_minutes_used, 0) AS minutes,
    greatest(sms_used, 0) AS sms,
    -- Whole-number arithmetic, because DuckDB divides decimals as doubles.
    CAST(if(
        data_limit_gb > 0,
        (CAST(gb * 8000000 AS BIGINT) + CAST(data_limit_gb * 100 AS BIGINT))
            // CAST(data_limit_gb * 200 AS BIGINT) * 0.01,
        0
    ) AS DECIMAL(14, 2)) AS utilization
FROM service_usage AS u
JOIN customer_subscriptions AS s USING (subscription_id)
JOIN service_plans USING (plan_id)
