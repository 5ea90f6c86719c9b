WITH spread AS (
    SELECT is_late, is_overdue,
        unnest(['all', 'plan_type', 'age_group']) AS dimension,
        unnest(['all', lower(plan_type), age_group]) AS segment
    FROM ${judged_bills}
    JOIN ${customer_outcomes} USING (customer_id)
    JOIN customer_subscriptions USING (subscription_id)
    JOIN service_plans USING (plan_id)
)
SELECT dimension, segment,
    count(*) AS bills,
    count(*) FILTER (is_late) AS late_bills,
    count(*) FILTER (is_overdue) AS overdue_bills,
    late_bills / bills AS late_rate,
    overdue_bills / bills AS overdue_rate
FROM spread
GROUP BY dimension, segment
