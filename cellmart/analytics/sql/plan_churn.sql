SELECT plan_id, l.plan_name, monthly_fee,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    count(*) / sum(count(*)) OVER () AS customer_share,
    churned / count(*) AS churn_rate
FROM ${latest_subscription} AS l
JOIN ${customer_outcomes} USING (customer_id)
JOIN service_plans USING (plan_id)
GROUP BY plan_id, l.plan_name, monthly_fee
