WITH measured (metric, plan_id, plan_name, amount) AS (
    SELECT 'revenue', plan_id, plan_name, sum(greatest(amount_due, 0))
    FROM service_plans
    LEFT JOIN customer_subscriptions USING (plan_id)
    LEFT JOIN billing_events USING (subscription_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'subscribers', plan_id, plan_name,
        count(DISTINCT customer_id) FILTER (end_date IS NULL OR end_date >= '2024-07-01')
    FROM service_plans LEFT JOIN customer_subscriptions USING (plan_id)
    GROUP BY ALL
)
SELECT metric,
    CAST(row_number() OVER (PARTITION BY metric ORDER BY amount DESC, plan_id) AS INTEGER) AS place,
    plan_id, trim(plan_name, ' ') AS plan_name, CAST(amount AS DECIMAL(20, 2)) AS metric_value
FROM measured
QUALIFY place <= 5
