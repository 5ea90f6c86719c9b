WITH daily AS (SELECT * FROM ${daily_customer_states}),
states AS (
    SELECT * EXCLUDE (is_seen) FROM daily WHERE is_seen AND run_at IN ('2024-05-01', '2024-06-01')
    UNION ALL
    SELECT TIMESTAMP '2024-07-01', c.customer_id, trim(c.last_name, ' '), lower(trim(c.email, ' ')),
        trim(c.city, ' '), lower(c.customer_status), current_plan_name
    FROM customers AS c
    LEFT JOIN daily ON daily.customer_id = c.customer_id AND run_at = '2024-07-01'
),
grid AS (
    SELECT DISTINCT customer_id,
        unnest(CAST(['2024-05-01', '2024-06-01', '2024-07-01'] AS TIMESTAMP[])) AS run_at
    FROM states
),
-- A run that does not see a customer has no tracked values for them, which ends their version.
turns AS (
    SELECT *, if(present, [customer_status, city, email, current_plan_name], NULL) AS tracked
    FROM grid LEFT JOIN (SELECT *, true AS present FROM states) USING (customer_id, run_at)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run_at)
),
spans AS (
    SELECT *, lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to FROM turns
)
SELECT customer_id, run_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    md5(customer_id || '-' || CAST(run_at AS VARCHAR)) AS customer_key,
    last_name, email, city, customer_status, current_plan_name
FROM spans
WHERE present
