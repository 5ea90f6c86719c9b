WITH figures (mart, row_count, distinct_keys, customers, total) AS (
    SELECT 'dim_date', 365, 365, 0, 0
    UNION ALL
    SELECT 'dim_service_plan', count(*), count(DISTINCT plan_key), 0, sum(monthly_fee) * 1.0
    FROM ${dim_service_plan}
    UNION ALL
    SELECT 'dim_customer', count(*), count(DISTINCT customer_key), count(DISTINCT customer_key), 0
    FROM ${dim_customer}
    UNION ALL
    SELECT 'fact_service_usage', count(*), count(DISTINCT usage_key), count(DISTINCT customer_key),
        sum(data_used_gb)
    FROM ${fact_service_usage}
    UNION ALL
    SELECT 'fact_billing_events', count(*), count(DISTINCT billing_key),
        count(DISTINCT customer_key), sum(amount_due) * 1.0
    FROM ${fact_billing_events}
)
SELECT * EXCLUDE (total), CAST(coalesce(total, 0) AS DECIMAL(20, 3)) AS control_total FROM figures
