WITH monthly AS (
    SELECT customer_id, date_diff('month', DATE '2024-03-01', billing_date) AS x,
        CAST(sum(greatest(amount_due, 0)) * 100 AS HUGEINT) AS cents
    FROM billing_events
    WHERE billing_date <= '2024-03-31'
    GROUP BY ALL
),
fitted AS (
    SELECT customer_id, count(*) AS months, regr_slope(cents / 100, x) AS slope,
        sign(count(*) * sum(x * cents) - sum(x) * sum(cents)) AS exact_sign
    FROM monthly
    GROUP BY customer_id
)
SELECT customer_id,
    coalesce(months, 0) AS billed_months,
    if(months > 1, slope * abs(exact_sign), NULL) AS spend_slope,
    if(months > 1, ['down', 'flat', 'up'][exact_sign + 2], NULL) AS spend_direction
FROM customers LEFT JOIN fitted USING (customer_id)
WHERE registration_date <= '2024-03-31'
