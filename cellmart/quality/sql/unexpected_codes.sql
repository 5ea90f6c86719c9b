WITH code_lists (column_name, codes) AS (
    VALUES
        ('plan_type', ['prepaid', 'postpaid']),
        ('gender', ['Male', 'Female', 'Other']),
        ('customer_status', ['active', 'churned', 'suspended']),
        ('subscription_status', ['active', 'cancelled', 'upgraded', 'downgraded']),
        ('payment_status', ['paid', 'overdue', 'pending']),
        ('issue_type', ['billing', 'technical', 'plan_change', 'other']),
        ('priority', ['low', 'medium', 'high']),
        ('status', ['open', 'resolved', 'escalated'])
)
SELECT table_name, column_name, cell AS code_value, count(*) AS row_count
FROM ${checked_cells} JOIN code_lists USING (column_name)
WHERE NOT list_contains(codes, cell)
GROUP BY ALL
