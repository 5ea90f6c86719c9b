WITH counts (table_name, row_count) AS (
    SELECT 'landed_customers', count(*) FROM landed_customers
    UNION ALL SELECT 'landed_plans', count(*) FROM landed_plans
    UNION ALL SELECT 'landed_usage', count(*) FROM landed_usage
    UNION ALL SELECT 'landed_bills', count(*) FROM landed_bills
)
SELECT *, row_count > 0 AS passed FROM counts
