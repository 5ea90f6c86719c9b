WITH cells (model, column_name, cell) AS (
    SELECT 'stg_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_customers})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_service_plans', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_service_plans})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_service_usage', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_service_usage})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_billing_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_billing_events})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_customer})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_service_plan', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${dim_service_plan})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_billing_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${fact_billing_events})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_service_usage', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ${fact_service_usage})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
tested (model, column_name, test_names) AS (
    VALUES
        ('stg_customers', 'customer_id', ['unique', 'not_null']),
        ('stg_customers', 'customer_status', ['accepted_values']),
        ('stg_customers', 'age_group', ['accepted_values']),
        ('stg_service_plans', 'plan_id', ['unique', 'not_null']),
        ('stg_service_plans', 'plan_type', ['accepted_values']),
        ('stg_service_usage', 'usage_id', ['unique', 'not_null']),
        ('stg_service_usage', 'customer_id', ['not_null']),
        ('stg_service_usage', 'data_used_gb', ['non_negative']),
        ('stg_service_usage', 'overage_charges', ['non_negative']),
        ('stg_billing_events', 'billing_id', ['unique', 'not_null']),
        ('stg_billing_events', 'amount_due', ['non_negative']),
        ('stg_billing_events', 'billing_date', ['date_in_range']),
        ('dim_customer', 'customer_key', ['unique', 'not_null']),
        ('dim_customer', 'customer_id', ['not_null']),
        ('dim_customer', 'customer_status', ['accepted_values']),
        ('dim_service_plan', 'plan_key', ['unique', 'not_null']),
        ('dim_service_plan', 'monthly_fee', ['non_negative']),
        ('fact_billing_events', 'billing_key', ['unique', 'not_null']),
        ('fact_billing_events', 'customer_key', ['not_null', 'relationships']),
        ('fact_billing_events', 'amount_due', ['non_negative']),
        ('fact_service_usage', 'usage_key', ['unique', 'not_null']),
        ('fact_service_usage', 'customer_key', ['not_null', 'relationships']),
        ('fact_service_usage', 'data_used_gb', ['non_negative'])
),
code_lists (column_name, codes) AS (
    VALUES
        ('customer_status', ['active', 'churned', 'suspended']),
        ('age_group', ['18-25', '26-35', '36-50', '50+']),
        ('plan_type', ['prepaid', 'postpaid'])
),
tests AS (SELECT model, column_name, unnest(test_names) AS test_name FROM tested),
counted AS (SELECT *, count(*) AS times FROM cells GROUP BY ALL),
parents AS (SELECT cell FROM cells WHERE model = 'dim_customer' AND column_name = 'customer_key')
SELECT model, column_name, test_name,
    CAST(coalesce(sum(CASE test_name
        WHEN 'unique' THEN if(cell IS NOT NULL AND times > 1, 1, 0)
        WHEN 'not_null' THEN if(cell IS NULL, times, 0)
        WHEN 'accepted_values' THEN if(NOT list_contains(codes, cell), 1, 0)
        WHEN 'non_negative' THEN if(cell LIKE '-%', times, 0)
        WHEN 'date_in_range' THEN if(cell NOT LIKE '2024-%', times, 0)
        WHEN 'relationships' THEN if(cell NOT IN (FROM parents), times, 0)
    END), 0) AS BIGINT) AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM tests
LEFT JOIN counted USING (model, column_name)
LEFT JOIN code_lists USING (column_name)
GROUP BY model, column_name, test_name
