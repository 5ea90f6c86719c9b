WITH grid AS (
    SELECT p.plan_id, monthly_fee, month_start, customer_id, start_date, end_date,
        start_date <= month_start AND (end_date IS NULL OR end_date >= month_start) AS covers
    FROM (SELECT *, unnest(${report_months}) AS month_start FROM service_plans) AS p
    LEFT JOIN customer_subscriptions AS s
        ON s.plan_id = p.plan_id AND (end_date IS NULL OR end_date >= start_date)
)
SELECT plan_id, month_start,
    count(*) FILTER (covers) AS subscriptions,
    count(DISTINCT customer_id) FILTER (covers) AS customers,
    CAST(subscriptions * monthly_fee AS DECIMAL(20, 2)) AS recurring_fees,
    count(*) FILTER (date_trunc('month', start_date) = month_start) AS started,
    count(*) FILTER (date_trunc('month', end_date) = month_start) AS ended
FROM grid
GROUP BY plan_id, month_start, monthly_fee
