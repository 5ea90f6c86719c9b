WITH keyed (table_name, key_value, content) AS (
    SELECT 'landed_plans', CAST(plan_id AS VARCHAR), to_json(business)
    FROM (SELECT COLUMNS('^[^_]') FROM landed_plans) AS business
    UNION ALL
    SELECT 'landed_customers', CAST(customer_id AS VARCHAR), to_json(business)
    FROM (SELECT COLUMNS('^[^_]') FROM landed_customers) AS business
    UNION ALL
    SELECT 'landed_subscriptions', CAST(subscription_id AS VARCHAR), to_json(business)
    FROM (SELECT COLUMNS('^[^_]') FROM landed_subscriptions) AS business
    UNION ALL
    SELECT 'landed_usage', CAST(usage_id AS VARCHAR), to_json(business)
    FROM (SELECT COLUMNS('^[^_]') FROM landed_usage) AS business
    UNION ALL
    SELECT 'landed_bills', CAST(billing_id AS VARCHAR), to_json(business)
    FROM (SELECT COLUMNS('^[^_]') FROM landed_bills) AS business
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
