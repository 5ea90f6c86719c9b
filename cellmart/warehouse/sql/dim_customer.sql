-- Descending order puts nulls last, so they rank lowest.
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
ranked AS (
    SELECT customer_id, start_date, plan_name, plan_tier,
        row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC)
            AS place
    FROM held LEFT JOIN catalogue USING (plan_id)
    WHERE is_active
)
SELECT md5(people.customer_id || '-2024-07-01 00:00:00') AS customer_key,
    people.customer_id, first_name, last_name, email, gender, city, country, age_group,
    registration_date, customer_status,
    CASE if(customer_status = 'churned', 'gone', latest.plan_tier)
        WHEN 'gone' THEN 'Churned'
        WHEN 'Premium' THEN 'High Value'
        WHEN 'Standard' THEN 'Medium Value'
        ELSE 'Low Value'
    END AS customer_segment,
    latest.plan_name AS current_plan_name,
    latest.start_date AS plan_start_date,
    TIMESTAMP '2024-07-01' AS plan_effective_from,
    CAST(NULL AS TIMESTAMP) AS plan_effective_to,
    true AS is_current,
    earlier.plan_name AS previous_plan_name
FROM people
LEFT JOIN ranked AS latest ON latest.customer_id = people.customer_id AND latest.place = 1
LEFT JOIN ranked AS earlier ON earlier.customer_id = people.customer_id AND earlier.place = 2
