WITH described AS (
    SELECT is_churned,
        customer_id IN (SELECT customer_id FROM service_usage WHERE overage_charges > 0)
            AS has_overage,
        (SELECT avg(satisfaction_score) FROM support_tickets WHERE customer_id = c.customer_id)
            AS score
    FROM ${customer_outcomes} AS c
)
SELECT has_overage,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate,
    count(score) AS rated_customers,
    avg(score) AS mean_satisfaction
FROM described
GROUP BY has_overage
