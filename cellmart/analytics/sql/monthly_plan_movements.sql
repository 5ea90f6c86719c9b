WITH held AS (
    SELECT DISTINCT ON (customer_id, day) customer_id, day, plan_id, monthly_fee
    FROM (
        SELECT *, make_date(2024, unnest(range(1, 8)), 1) AS day
        FROM customer_subscriptions JOIN service_plans USING (plan_id)
    )
    WHERE start_date <= day AND (end_date IS NULL OR end_date >= day)
    ORDER BY start_date DESC, subscription_id DESC
),
opening AS (SELECT *, day AS month_start FROM held),
closing AS (SELECT *, CAST(day - INTERVAL 1 MONTH AS DATE) AS month_start FROM held)
SELECT month_start,
    CASE
        WHEN opening.plan_id IS NULL THEN 'joined'
        WHEN closing.plan_id IS NULL THEN 'left'
        WHEN closing.plan_id = opening.plan_id THEN 'stayed'
        WHEN closing.monthly_fee > opening.monthly_fee THEN 'upgrade'
        WHEN closing.monthly_fee < opening.monthly_fee THEN 'downgrade'
        ELSE 'lateral'
    END AS movement,
    count(*) AS customers,
    CAST(coalesce(sum(opening.monthly_fee), 0) AS DECIMAL(20, 2)) AS opening_fees,
    CAST(coalesce(sum(closing.monthly_fee), 0) AS DECIMAL(20, 2)) AS closing_fees
FROM opening FULL JOIN closing USING (customer_id, month_start)
WHERE month_start BETWEEN '2024-01-01' AND '2024-06-01'
GROUP BY ALL
