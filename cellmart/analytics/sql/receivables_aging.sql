SELECT coalesce(lower(p.plan_type), 'unknown') AS plan_type,
    CASE
        WHEN billing_date >= '2024-06-01' THEN '0-30'
        WHEN billing_date >= '2024-05-02' THEN '31-60'
        WHEN billing_date >= '2024-04-02' THEN '61-90'
        ELSE '91+'
    END AS age_band,
    count(*) AS bills,
    count(DISTINCT b.customer_id) AS customers,
    CAST(sum(amount_due - amount_paid) AS DECIMAL(20, 2)) AS outstanding
FROM billing_events AS b
LEFT JOIN customer_subscriptions USING (subscription_id)
LEFT JOIN service_plans AS p USING (plan_id)
WHERE amount_due - amount_paid > 0
GROUP BY ALL
