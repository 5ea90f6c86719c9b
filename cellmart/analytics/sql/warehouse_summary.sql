WITH changers AS (
    SELECT customer_id FROM customer_subscriptions SEMI JOIN customers USING (customer_id)
    WHERE start_date <= '2024-07-01'
    GROUP BY customer_id HAVING count(DISTINCT plan_id) > 1
)
SELECT
    (SELECT count(*) FROM customers) AS customers,
    (SELECT count(*) FROM customers WHERE lower(customer_status) = 'churned') AS churned,
    (SELECT count(*) FROM changers) AS plan_changers,
    (SELECT count(*) FROM ${judged_bills} WHERE is_late) AS late_bills,
    (SELECT count(*) FROM service_usage) AS usage_rows,
    (SELECT count(*) FROM billing_events) AS billing_rows
