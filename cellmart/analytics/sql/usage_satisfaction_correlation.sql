WITH metrics AS (
    SELECT unnest(['data_used_gb', 'call_minutes_used', 'sms_used', 'overage_charges']) AS metric
),
grid AS (SELECT metric, unnest(['satisfaction', 'churn']) AS outcome FROM metrics),
means AS (
    UNPIVOT (
        SELECT customer_id, avg(greatest(COLUMNS('_used|_charges'), 0))
        FROM service_usage GROUP BY customer_id
    ) ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME metric VALUE x
),
outcomes (customer_id, outcome, y) AS (
    SELECT customer_id, 'churn', CAST(is_churned AS DOUBLE) FROM ${customer_outcomes}
    UNION ALL
    SELECT customer_id, 'satisfaction', avg(satisfaction_score)
    FROM support_tickets SEMI JOIN customers USING (customer_id)
    WHERE satisfaction_score IS NOT NULL
    GROUP BY customer_id
)
SELECT metric, outcome, count(x) AS customers,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM grid LEFT JOIN (FROM means JOIN outcomes USING (customer_id)) USING (metric, outcome)
GROUP BY metric, outcome
