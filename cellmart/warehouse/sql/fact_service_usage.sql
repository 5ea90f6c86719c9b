SELECT md5(CAST(usage_id AS VARCHAR)) AS usage_key,
    md5(event.customer_id || '-2024-07-01 00:00:00') AS customer_key,
    md5(CAST(plan_id AS VARCHAR)) AS plan_key,
    CAST(strftime(usage_date, '%Y%m%d') AS INTEGER) AS date_key,
    data_used_gb, call_minutes_used, sms_used, overage_charges,
    -- Whole-number arithmetic, because DuckDB divides decimals as doubles.
    CAST(if(
        data_limit_gb > 0,
        (CAST(data_used_gb * 8000000 AS BIGINT) + CAST(data_limit_gb * 100 AS BIGINT))
            // CAST(data_limit_gb * 200 AS BIGINT) * 0.01,
        0
    ) AS DECIMAL(14, 2)) AS data_utilization_pct
FROM ${stg_service_usage} AS event
JOIN landed_subscriptions USING (subscription_id)
JOIN landed_plans USING (plan_id)
WHERE usage_date BETWEEN '2024-01-01' AND '2024-12-30'
    AND event.customer_id IN (SELECT customer_id FROM landed_customers)
