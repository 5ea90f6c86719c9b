WITH latest AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_subscriptions
    WHERE start_date <= '2024-03-31'
    ORDER BY start_date DESC, subscription_id DESC
)
SELECT customer_id,
    CAST(date_diff('month', registration_date, DATE '2024-03-31') AS INTEGER)
        AS months_since_registration,
    CAST(date_diff('month', start_date, DATE '2024-03-31') AS INTEGER) AS months_on_current_plan,
    monthly_fee, plan_tier
FROM customers LEFT JOIN latest USING (customer_id) LEFT JOIN ${tiered_plans} USING (plan_id)
WHERE registration_date <= '2024-03-31'
