WITH described AS (
    SELECT is_churned,
        customer_id IN (SELECT customer_id FROM ${rated_usage} WHERE utilization > 100)
            AS over_limit
    FROM ${customer_outcomes}
)
SELECT over_limit,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate
FROM described
GROUP BY over_limit
