WITH cells AS (SELECT * FROM ${checked_cells})
SELECT table_name, row_id, column_name, 'not_null' AS rule_name
FROM cells
WHERE cell IS NULL AND table_name <> 'support_tickets' AND column_name IN (
    'plan_id', 'customer_id', 'subscription_id', 'usage_id', 'billing_id', 'plan_name', 'plan_type',
    'monthly_fee', 'first_name', 'last_name', 'registration_date', 'start_date', 'usage_date',
    'billing_date', 'billing_period_start', 'billing_period_end', 'amount_due'
)
UNION ALL
SELECT table_name, row_id, column_name, 'max_length'
FROM cells
WHERE length(cell) > CASE
    WHEN column_name = 'gender' THEN 10
    WHEN column_name IN ('customer_id', 'phone_number', 'plan_type', 'priority') THEN 20
    WHEN column_name LIKE '%status' THEN 20
    WHEN column_name IN ('payment_method', 'issue_type') THEN 50
    WHEN column_name IN ('first_name', 'last_name', 'city', 'country', 'plan_name') THEN 100
    WHEN column_name = 'email' THEN 200
END
UNION ALL
SELECT 'support_tickets', CAST(ticket_id AS VARCHAR), 'satisfaction_score', 'range'
FROM support_tickets
WHERE satisfaction_score NOT BETWEEN 1 AND 5
