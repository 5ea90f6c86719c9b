SELECT md5(CAST(billing_id AS VARCHAR)) AS billing_key,
    md5(event.customer_id || '-2024-07-01 00:00:00') AS customer_key,
    md5(CAST(plan_id AS VARCHAR)) AS plan_key,
    CAST(strftime(billing_date, '%Y%m%d') AS INTEGER) AS date_key,
    amount_due, amount_paid, outstanding_balance, days_to_payment, is_overdue, payment_status,
    payment_method
FROM ${stg_billing_events} AS event
JOIN landed_subscriptions USING (subscription_id)
JOIN landed_plans USING (plan_id)
WHERE billing_date BETWEEN '2024-01-01' AND '2024-12-30'
    AND event.customer_id IN (SELECT customer_id FROM landed_customers)
