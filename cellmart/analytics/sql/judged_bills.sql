-- Each bill with whether it was paid late and whether it is overdue on the run date.
SELECT *,
    (payment_date >= billing_date + 15) IS TRUE AS is_late,
    (payment_status = 'overdue' OR (payment_date IS NULL AND billing_date < '2024-06-01'))
        IS TRUE AS is_overdue
FROM billing_events
