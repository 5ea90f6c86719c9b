WITH recent AS (
    SELECT *, if(payment_date <= '2024-03-31', payment_date - billing_date, NULL) AS delay
    FROM billing_events
    WHERE billing_date BETWEEN '2024-01-01' AND '2024-03-31'
)
SELECT customer_id,
    count(billing_id) AS recent_bills,
    avg(delay) AS mean_days_to_payment,
    CAST(max(delay) AS INTEGER) AS max_days_to_payment,
    count(*) FILTER (delay IS NULL AND billing_date < '2024-03-01') AS overdue_bills
FROM customers LEFT JOIN recent USING (customer_id)
WHERE registration_date <= '2024-03-31'
GROUP BY customer_id
