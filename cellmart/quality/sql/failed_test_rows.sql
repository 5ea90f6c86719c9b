-- The tests that can fail. Cleaning and keying see to it that the other ones always pass.
WITH keys (model, column_name, row_key) AS (
    SELECT 'stg_customers', 'customer_id', customer_id FROM ${stg_customers}
    UNION ALL SELECT 'stg_service_plans', 'plan_id', plan_id::VARCHAR FROM ${stg_service_plans}
    UNION ALL SELECT 'stg_service_usage', 'usage_id', usage_id::VARCHAR FROM ${stg_service_usage}
    UNION ALL
    SELECT 'stg_billing_events', 'billing_id', billing_id::VARCHAR FROM ${stg_billing_events}
    UNION ALL SELECT 'dim_service_plan', 'plan_key', plan_key FROM ${dim_service_plan}
    UNION ALL SELECT 'fact_billing_events', 'billing_key', billing_key FROM ${fact_billing_events}
    UNION ALL SELECT 'fact_service_usage', 'usage_key', usage_key FROM ${fact_service_usage}
)
SELECT model, column_name, 'unique' AS test_name, row_key, row_key AS bad_value
FROM keys
QUALIFY count(row_key) OVER (PARTITION BY model, row_key) > 1
UNION ALL
SELECT model, column_name, 'not_null', NULL, NULL FROM keys WHERE row_key IS NULL
UNION ALL
SELECT 'stg_customers', 'customer_status', 'accepted_values', customer_id, customer_status
FROM ${stg_customers} WHERE customer_status NOT IN ('active', 'churned', 'suspended')
UNION ALL
SELECT 'dim_customer', 'customer_status', 'accepted_values', customer_key, customer_status
FROM ${dim_customer} WHERE customer_status NOT IN ('active', 'churned', 'suspended')
UNION ALL
SELECT 'stg_service_plans', 'plan_type', 'accepted_values', plan_id::VARCHAR, plan_type
FROM ${stg_service_plans} WHERE plan_type NOT IN ('prepaid', 'postpaid')
UNION ALL
SELECT 'stg_billing_events', 'billing_date', 'date_in_range', billing_id::VARCHAR,
    billing_date::VARCHAR
FROM ${stg_billing_events} WHERE year(billing_date) <> 2024
UNION ALL
SELECT 'dim_service_plan', 'monthly_fee', 'non_negative', plan_key, monthly_fee::VARCHAR
FROM ${dim_service_plan} WHERE monthly_fee < 0
