WITH landed (table_name, has_key, customer, subscription, day, amount) AS (
    SELECT 'landed_usage', usage_id IS NOT NULL AND customer_id IS NOT NULL
        AND usage_date IS NOT NULL, customer_id, subscription_id, usage_date, data_used_gb
    FROM landed_usage
    UNION ALL
    SELECT 'landed_bills', billing_id IS NOT NULL, customer_id, subscription_id, billing_date,
        amount_due
    FROM landed_bills
),
traced AS (
    SELECT *,
        EXISTS (FROM landed_subscriptions WHERE subscription_id = subscription) AS has_subscription,
        EXISTS (FROM landed_customers WHERE customer_id = customer) AS has_customer,
        (
            SELECT count(*) FROM landed_subscriptions JOIN landed_plans USING (plan_id)
            WHERE subscription_id = subscription
        ) AS matches
    FROM landed
)
SELECT table_name,
    CASE
        WHEN NOT has_key THEN 'missing_key'
        WHEN NOT has_subscription THEN 'no_subscription'
        WHEN NOT has_customer THEN 'no_customer'
        WHEN matches = 0 THEN 'no_plan'
        WHEN (day BETWEEN '2024-01-01' AND '2024-12-30') IS NOT TRUE THEN 'no_date'
        WHEN matches > 1 THEN 'multiplied'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count,
    CAST(sum(greatest(amount, 0)) AS DECIMAL(20, 3)) AS quantity
FROM traced
GROUP BY ALL
