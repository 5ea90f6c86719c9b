SELECT plan_id, trim(plan_name, ' ') AS plan_name,
    count(DISTINCT b.customer_id) AS customers,
    count(*) AS bills,
    CAST(sum(greatest(amount_due, 0)) AS DECIMAL(20, 2)) AS billed,
    CAST(sum(greatest(amount_paid, 0)) AS DECIMAL(20, 2)) AS collected,
    CAST(sum(greatest(amount_due - amount_paid, 0)) AS DECIMAL(20, 2)) AS outstanding,
    billed / nullif(sum(billed) OVER (), 0) AS revenue_share
FROM billing_events AS b
SEMI JOIN customers USING (customer_id)
JOIN customer_subscriptions USING (subscription_id)
JOIN service_plans AS p USING (plan_id)
WHERE billing_date BETWEEN '2024-01-01' AND '2024-12-30'
GROUP BY plan_id, p.plan_name
