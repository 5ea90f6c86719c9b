WITH first_state AS (WITH run AS (SELECT DATE '2024-06-30') FROM ${state_with_ended_plans}),
loaded_customers AS (FROM ${load_changed_customers}),
loaded_plans AS (FROM ${refresh_service_plans}),
loaded_usage AS (FROM ${load_new_usage}),
loaded_bills AS (FROM ${refresh_pending_bills}),
loaded_subscriptions AS (
    SELECT * FROM landed_subscriptions ANTI JOIN customer_subscriptions USING (subscription_id)
    UNION ALL
    SELECT * EXCLUDE (created_at), TIMESTAMP '2024-07-01', 'source_db' FROM customer_subscriptions
)
SELECT * FROM (
    -- From here on, the loaded tables stand in for the given ones.
    WITH landed_customers AS (FROM loaded_customers),
    landed_plans AS (FROM loaded_plans),
    landed_usage AS (FROM loaded_usage),
    landed_bills AS (FROM loaded_bills),
    landed_subscriptions AS (FROM loaded_subscriptions),
    second_state AS (WITH run AS (SELECT DATE '2024-07-01') FROM ${state_with_ended_plans}),
    unchanged AS (
        SELECT customer_id, tracked FROM first_state
        INTERSECT
        SELECT customer_id, tracked FROM second_state
    ),
    versions AS (
        SELECT *, TIMESTAMP '2024-06-30' AS opened,
            customer_id IN (SELECT customer_id FROM unchanged) AS is_current
        FROM first_state
        UNION ALL
        SELECT *, TIMESTAMP '2024-07-01', true
        FROM second_state ANTI JOIN unchanged USING (customer_id)
    ),
    -- The facts' statements key every customer as if their version had opened on the run date.
    keyed AS (
        SELECT *, if(is_current, md5(customer_id || '-2024-07-01 00:00:00'), NULL) AS fact_key
        FROM versions
    ),
    used AS (
        SELECT customer_key AS fact_key, count(*) AS events, sum(data_used_gb) AS total
        FROM ${fact_service_usage} GROUP BY 1
    ),
    billed AS (
        SELECT customer_key AS fact_key, count(*) AS events, sum(amount_paid) AS total
        FROM ${fact_billing_events} GROUP BY 1
    )
    SELECT customer_id,
        opened AS plan_effective_from,
        if(is_current, NULL, TIMESTAMP '2024-07-01') AS plan_effective_to,
        is_current,
        md5(customer_id || '-' || opened) AS customer_key,
        customer_status, city, email, current_plan_name, previous_plan_name,
        coalesce(used.events, 0) AS usage_rows,
        CAST(coalesce(used.total, 0) AS DECIMAL(20, 3)) AS data_used_gb,
        coalesce(billed.events, 0) AS bills,
        CAST(coalesce(billed.total, 0) AS DECIMAL(20, 2)) AS amount_paid
    FROM keyed LEFT JOIN used USING (fact_key) LEFT JOIN billed USING (fact_key)
)
