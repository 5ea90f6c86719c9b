WITH live AS (
    SELECT customer_id, monthly_fee
    FROM customer_subscriptions
    JOIN service_plans USING (plan_id)
    JOIN ${customer_outcomes} USING (customer_id)
    WHERE NOT is_churned AND (end_date IS NULL OR end_date >= '2024-07-01')
),
complaining AS (
    SELECT customer_id FROM support_tickets
    WHERE created_date BETWEEN '2024-06-02' AND '2024-07-01'
    GROUP BY customer_id HAVING count(*) >= 2
),
cohorts (cohort, customers, amount, rate) AS (
    SELECT 'basic_tier', count(DISTINCT customer_id), 12 * sum(monthly_fee), 0.20
    FROM live WHERE monthly_fee < 15
    UNION ALL
    SELECT 'ticket_burst', count(DISTINCT customer_id), 12 * sum(monthly_fee), 0.25
    FROM live SEMI JOIN complaining USING (customer_id)
    UNION ALL
    SELECT 'late_bills', count(DISTINCT customer_id), 2 * sum(greatest(amount_due, 0)), 0.20
    FROM ${judged_bills} WHERE is_late AND billing_date BETWEEN '2024-01-01' AND '2024-06-30'
)
SELECT cohort, customers,
    CAST(coalesce(amount, 0) AS DECIMAL(20, 2)) AS annual_amount,
    CAST(round(annual_amount * rate, 2) AS DECIMAL(20, 2)) AS recoverable
FROM cohorts
