WITH openings AS (
    SELECT *, [customer_status, city, email, current_plan_name] AS tracked
    FROM ${daily_customer_states}
    WHERE is_seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run_at)
)
SELECT customer_id,
    run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to,
    customer_status, city, email, current_plan_name
FROM openings
