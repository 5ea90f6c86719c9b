SELECT subscription_id, customer_id, start_date AS change_date,
    lag(plan_id) OVER in_order AS old_plan_id,
    plan_id AS new_plan_id,
    CAST(monthly_fee - lag(monthly_fee) OVER in_order AS DECIMAL(11, 2)) AS fee_change,
    CASE sign(fee_change) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'lateral' END
        AS direction,
    CAST(fee_place - lag(fee_place) OVER in_order AS INTEGER) AS steps
FROM customer_subscriptions JOIN ${tiered_plans} USING (plan_id)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, subscription_id)
QUALIFY old_plan_id <> new_plan_id
