SELECT
    CASE
        WHEN NOT is_churned THEN 'stayed'
        WHEN churn_date - billing_date > 90 THEN '91+'
        WHEN churn_date - billing_date > 60 THEN '61-90'
        WHEN churn_date - billing_date > 30 THEN '31-60'
        ELSE '0-30'
    END AS days_before_leaving,
    count(*) AS bills,
    count(*) FILTER (is_late OR is_overdue) AS problem_bills,
    problem_bills / bills AS problem_rate
FROM ${judged_bills} JOIN ${customer_outcomes} USING (customer_id)
WHERE billing_date < '2024-06-01' AND (NOT is_churned OR billing_date <= churn_date)
GROUP BY days_before_leaving
