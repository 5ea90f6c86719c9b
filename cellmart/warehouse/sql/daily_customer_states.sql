-- What a run at each midnight of the half year sees of every customer.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY))
        AS run_at
),
seen AS (
    SELECT DISTINCT ON (run_at, customer_id) *
    FROM runs JOIN customer_changes ON updated_at < run_at
    ORDER BY updated_at DESC, received_at DESC
),
held AS (
    SELECT DISTINCT ON (run_at, customer_id) run_at, customer_id, plan_id
    FROM runs JOIN customer_subscriptions
        ON coalesce(created_at, '-infinity') < run_at AND coalesce(end_date, 'infinity') >= run_at
    ORDER BY start_date DESC, subscription_id DESC
)
SELECT run_at, customer_id, updated_at IS NOT NULL AS is_seen,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    trim(city, ' ') AS city,
    lower(customer_status) AS customer_status,
    trim(plan_name, ' ') AS current_plan_name
FROM seen FULL JOIN held USING (run_at, customer_id) LEFT JOIN service_plans USING (plan_id)
