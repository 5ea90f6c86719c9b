WITH months AS (
    SELECT *, unnest(${report_months}) AS period_start
    FROM customer_subscriptions JOIN service_plans USING (plan_id)
)
SELECT m.subscription_id, period_start,
    last_day(period_start) AS period_end,
    last_day(period_start) + 1 AS billing_date,
    m.customer_id,
    monthly_fee AS expected_amount,
    count(billing_id) AS bills,
    CAST(sum(greatest(amount_due, 0)) AS DECIMAL(20, 2)) AS billed_amount
FROM months AS m
LEFT JOIN billing_events AS b
    ON b.subscription_id = m.subscription_id
    AND billing_period_start BETWEEN period_start AND last_day(period_start)
WHERE start_date <= period_start AND (end_date IS NULL OR end_date >= period_start)
GROUP BY ALL
