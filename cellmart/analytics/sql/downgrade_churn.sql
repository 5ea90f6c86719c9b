SELECT count(DISTINCT customer_id) AS downgraders,
    count(DISTINCT customer_id) FILTER (churn_date - change_date BETWEEN 0 AND 90)
        AS churned_within_90_days,
    churned_within_90_days / nullif(downgraders, 0) AS churn_rate
FROM ${plan_changes} JOIN ${customer_outcomes} USING (customer_id)
WHERE direction = 'downgrade' AND change_date <= '2024-07-01'
