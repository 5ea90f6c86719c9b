-- The number held can rise only on a start date, so those days and the run date are enough.
WITH days AS (
    SELECT DISTINCT customer_id, unnest([start_date, DATE '2024-07-01']) AS day
    FROM customer_subscriptions
),
levels AS (
    SELECT customer_id, day, count(*) AS held
    FROM days JOIN customer_subscriptions USING (customer_id)
    WHERE start_date <= day AND (end_date IS NULL OR end_date >= day)
    GROUP BY ALL
)
SELECT customer_id,
    max(held) AS peak_subscriptions,
    first(day ORDER BY held DESC, day) AS peak_date,
    min(day) FILTER (held >= 2) AS first_overlap_date,
    coalesce(max(held) FILTER (day = '2024-07-01'), 0) AS current_subscriptions
FROM levels
GROUP BY customer_id
HAVING max(held) >= 2
