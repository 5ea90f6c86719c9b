WITH counts (table_name, source_keys, landed_keys, all_keys) AS (
    SELECT 'landed_plans', count(DISTINCT s.plan_id),
        count(DISTINCT l.plan_id), count(DISTINCT plan_id)
    FROM service_plans AS s FULL JOIN landed_plans AS l USING (plan_id)
    UNION ALL
    SELECT 'landed_customers', count(DISTINCT s.customer_id),
        count(DISTINCT l.customer_id), count(DISTINCT customer_id)
    FROM customers AS s FULL JOIN landed_customers AS l USING (customer_id)
    UNION ALL
    SELECT 'landed_subscriptions', count(DISTINCT s.subscription_id),
        count(DISTINCT l.subscription_id), count(DISTINCT subscription_id)
    FROM customer_subscriptions AS s FULL JOIN landed_subscriptions AS l USING (subscription_id)
    UNION ALL
    SELECT 'landed_usage', count(DISTINCT s.usage_id),
        count(DISTINCT l.usage_id), count(DISTINCT usage_id)
    FROM service_usage AS s FULL JOIN landed_usage AS l USING (usage_id)
    UNION ALL
    SELECT 'landed_bills', count(DISTINCT s.billing_id),
        count(DISTINCT l.billing_id), count(DISTINCT billing_id)
    FROM billing_events AS s FULL JOIN landed_bills AS l USING (billing_id)
)
SELECT table_name, source_keys, landed_keys,
    all_keys - landed_keys AS missing_keys,
    all_keys - source_keys AS deleted_keys
FROM counts
