WITH june AS (
    SELECT subscription_id, CAST(sum(gb) AS DECIMAL(20, 3)) AS used_gb
    FROM ${rated_usage}
    WHERE month_start = '2024-06-01'
    GROUP BY subscription_id
)
SELECT DISTINCT ON (subscription_id) subscription_id, customer_id, present.plan_id, used_gb,
    offer.plan_id AS suggested_plan_id,
    CAST(offer.monthly_fee - present.monthly_fee AS DECIMAL(11, 2)) AS extra_fee
FROM june
JOIN customer_subscriptions USING (subscription_id)
JOIN service_plans AS present USING (plan_id)
LEFT JOIN service_plans AS offer
    ON lower(offer.plan_type) = lower(present.plan_type)
    AND (offer.data_limit_gb = -1 OR used_gb < 0.8 * offer.data_limit_gb)
WHERE (end_date IS NULL OR end_date >= '2024-07-01')
    AND present.data_limit_gb > 0 AND used_gb >= 0.8 * present.data_limit_gb
ORDER BY offer.monthly_fee, offer.plan_id
