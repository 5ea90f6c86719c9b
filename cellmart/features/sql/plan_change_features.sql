WITH latest AS (
    SELECT DISTINCT ON (customer_id) *,
        count(*) FILTER (change_date >= '2023-10-01') OVER (PARTITION BY customer_id) AS recent
    FROM ${plan_changes}
    WHERE change_date <= '2024-03-31'
    ORDER BY change_date DESC, subscription_id DESC
)
SELECT customer_id,
    coalesce(direction, 'none') AS plan_change_direction,
    coalesce(steps, 0) AS plan_change_steps,
    CAST(DATE '2024-03-31' - change_date AS INTEGER) AS days_since_plan_change,
    coalesce(recent, 0) AS plan_changes_6m
FROM customers LEFT JOIN latest USING (customer_id)
WHERE registration_date <= '2024-03-31'
