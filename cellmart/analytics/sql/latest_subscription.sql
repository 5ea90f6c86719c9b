WITH latest AS (
    SELECT s.*, trim(p.plan_name, ' ') AS plan_name,
        lag(trim(p.plan_name, ' ')) OVER in_order AS previous_plan_name
    FROM customer_subscriptions AS s LEFT JOIN service_plans AS p USING (plan_id)
    WHERE start_date <= '2024-07-01'
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
    QUALIFY lead(subscription_id) OVER in_order IS NULL
)
SELECT customer_id, subscription_id, plan_id, start_date, plan_name,
    subscription_id IS NOT NULL AND (end_date IS NULL OR end_date >= '2024-07-01') AS is_active,
    previous_plan_name
FROM customers LEFT JOIN latest USING (customer_id)
