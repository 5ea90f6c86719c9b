WITH loaded_customers AS (FROM ${load_changed_customers}),
loaded_plans AS (FROM ${refresh_service_plans})
SELECT * FROM (
    -- From here on, the two loaded tables stand in for the given ones.
    WITH landed_customers AS (FROM loaded_customers),
    landed_plans AS (FROM loaded_plans),
    sizes (model, row_count) AS (
        SELECT 'dim_date', 365
        UNION ALL SELECT 'stg_customers', count(*) FROM ${stg_customers}
        UNION ALL SELECT 'stg_service_plans', count(*) FROM ${stg_service_plans}
        UNION ALL SELECT 'stg_service_usage', count(*) FROM ${stg_service_usage}
        UNION ALL SELECT 'stg_billing_events', count(*) FROM ${stg_billing_events}
        UNION ALL SELECT 'dim_customer', count(*) FROM ${dim_customer}
        UNION ALL SELECT 'dim_service_plan', count(*) FROM ${dim_service_plan}
        UNION ALL SELECT 'fact_billing_events', count(*) FROM ${fact_billing_events}
        UNION ALL SELECT 'fact_service_usage', count(*) FROM ${fact_service_usage}
        UNION ALL SELECT 'stg_subscriptions', count(*) FROM ${stg_subscriptions}
    )
    SELECT model, row_count,
        CAST(count(test_name) AS INTEGER) AS tests,
        CAST(count(*) FILTER (status = 'fail') AS INTEGER) AS failed_tests,
        CAST(coalesce(sum(failures), 0) AS BIGINT) AS failures
    FROM sizes LEFT JOIN ${warehouse_test_suite} USING (model)
    GROUP BY model, row_count
)
