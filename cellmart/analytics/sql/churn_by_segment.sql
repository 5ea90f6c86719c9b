WITH spread AS (
    SELECT is_churned,
        unnest(['plan_tier', 'age_group', 'city']) AS dimension,
        unnest([plan_tier, age_group, nullif(trim(city, ' '), '')]) AS label
    FROM ${customer_outcomes}
    JOIN ${latest_subscription} USING (customer_id)
    LEFT JOIN ${tiered_plans} USING (plan_id)
)
SELECT dimension, coalesce(label, 'unknown') AS segment,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate
FROM spread
GROUP BY dimension, segment
