SELECT COLUMNS('_id$|^billing_'),
    CAST(greatest(b.amount_due, 0) AS DECIMAL(10, 2)) AS amount_due,
    CAST(greatest(b.amount_paid, 0) AS DECIMAL(10, 2)) AS amount_paid,
    CAST(greatest(b.amount_due - b.amount_paid, 0) AS DECIMAL(11, 2)) AS outstanding_balance,
    payment_date,
    lower(b.payment_status) AS payment_status,
    payment_method,
    CAST(payment_date - billing_date AS INTEGER) AS days_to_payment,
    (b.payment_status = 'overdue' OR (payment_date IS NULL AND billing_date < '2024-06-01'))
        IS TRUE AS is_overdue,
    _loaded_at
FROM landed_bills AS b
WHERE billing_id IS NOT NULL
