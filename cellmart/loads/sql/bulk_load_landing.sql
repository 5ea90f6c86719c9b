WITH copied (table_name, is_invalid, measure) AS (
    SELECT 'landed_plans', false, monthly_fee FROM service_plans
    UNION ALL SELECT 'landed_customers', email IS NULL, NULL FROM customers
    UNION ALL SELECT 'landed_subscriptions', false, NULL FROM customer_subscriptions
    UNION ALL SELECT 'landed_usage', false, data_used_gb FROM service_usage
    UNION ALL SELECT 'landed_bills', false, amount_due FROM billing_events
),
names (table_name) AS (
    VALUES ('landed_plans'), ('landed_customers'), ('landed_subscriptions'), ('landed_usage'),
        ('landed_bills')
)
SELECT table_name,
    count(is_invalid) AS row_count,
    count(*) FILTER (is_invalid) AS invalid_rows,
    CAST(coalesce(sum(measure), 0) AS DECIMAL(20, 3)) AS control_total,
    if(count(is_invalid) > 0, TIMESTAMP '2024-07-01', NULL) AS loaded_at
FROM names LEFT JOIN copied USING (table_name)
GROUP BY table_name
