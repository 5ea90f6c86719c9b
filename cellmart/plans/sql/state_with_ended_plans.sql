-- What a run on the day in `run` sees, with the previous plan from ended subscriptions too.
WITH people AS (
    SELECT DISTINCT ON (customer_id) * FROM ${stg_customers}
    ORDER BY _loaded_at DESC, COLUMNS(*) DESC
),
held AS (
    SELECT DISTINCT ON (subscription_id) * FROM ${stg_subscriptions}
    ORDER BY _loaded_at DESC, COLUMNS(*) DESC
),
catalogue AS (
    SELECT DISTINCT ON (plan_id) * FROM ${stg_service_plans}
    ORDER BY _loaded_at DESC, COLUMNS(*) DESC
),
chained AS (
    SELECT customer_id, subscription_id, start_date, effective_end_date, plan_name,
        lag(plan_name) OVER (
            PARTITION BY customer_id ORDER BY start_date NULLS FIRST, subscription_id
        ) AS previous_plan_name
    FROM held LEFT JOIN catalogue USING (plan_id)
),
latest AS (
    SELECT DISTINCT ON (customer_id) * FROM chained
    WHERE effective_end_date >= (FROM run)
    ORDER BY start_date DESC, subscription_id DESC
)
SELECT customer_id, customer_status, city, email, plan_name AS current_plan_name,
    previous_plan_name, [customer_status, city, email, plan_name] AS tracked
FROM people LEFT JOIN latest USING (customer_id)
