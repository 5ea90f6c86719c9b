WITH weeks AS (
    SELECT *, DATE '2024-01-01' + CAST(7 * unnest(range(26)) AS INTEGER) AS week_start
    FROM customer_subscriptions
)
SELECT w.subscription_id, week_start, w.customer_id,
    count(usage_id) AS usage_rows,
    CAST(sum(greatest(data_used_gb, 0)) AS DECIMAL(20, 3)) AS data_used_gb
FROM weeks AS w
LEFT JOIN service_usage AS u
    ON u.subscription_id = w.subscription_id AND usage_date BETWEEN week_start AND week_start + 6
WHERE start_date <= week_start AND (end_date IS NULL OR end_date >= week_start)
GROUP BY ALL
