SELECT c.customer_id,
    CAST(sum(greatest(overage_charges, 0)) AS DECIMAL(20, 2)) AS overage_total,
    count(DISTINCT date_trunc('week', usage_date)) AS usage_weeks,
    count(DISTINCT date_trunc('week', usage_date)) FILTER (overage_charges > 0) AS overage_weeks,
    overage_weeks / nullif(usage_weeks, 0) AS overage_week_share
FROM customers AS c
LEFT JOIN service_usage AS u ON u.customer_id = c.customer_id AND usage_date <= '2024-03-31'
WHERE registration_date <= '2024-03-31'
GROUP BY c.customer_id
