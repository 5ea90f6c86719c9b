WITH latest AS (
    SELECT DISTINCT ON (customer_id) * FROM ${plan_changes}
    WHERE change_date <= '2024-07-01'
    ORDER BY change_date DESC, subscription_id DESC
),
described AS (
    SELECT customer_id, is_churned, coalesce(latest.direction, 'none') AS direction,
        avg(greatest(amount_due, 0)) FILTER (billing_date <= change_date) AS earlier,
        avg(greatest(amount_due, 0)) FILTER (billing_date > change_date) AS later,
        sum(greatest(amount_due, 0)) AS billed
    FROM ${customer_outcomes}
    LEFT JOIN latest USING (customer_id)
    LEFT JOIN billing_events USING (customer_id)
    GROUP BY ALL
)
SELECT direction,
    count(*) AS customers,
    avg(earlier) FILTER (later IS NOT NULL) AS mean_bill_before,
    avg(later) FILTER (earlier IS NOT NULL) AS mean_bill_after,
    100 * (mean_bill_after - mean_bill_before) / nullif(mean_bill_before, 0) AS change_pct,
    avg(billed) AS billed_per_customer,
    avg(CAST(is_churned AS INTEGER)) AS churn_rate
FROM described
GROUP BY direction
