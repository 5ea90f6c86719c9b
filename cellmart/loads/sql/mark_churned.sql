WITH leavers AS (
    SELECT customer_id, true AS gone FROM customer_subscriptions
    WHERE lower(subscription_status) = 'cancelled'
    EXCEPT
    SELECT customer_id, true FROM customer_subscriptions
    WHERE end_date IS NULL OR end_date >= DATE '2024-07-01'
)
SELECT customer_id,
    if(gone, 'churned', customer_status) AS customer_status,
    if(gone, TIMESTAMP '2024-07-01', updated_at) AS updated_at
FROM customers LEFT JOIN leavers USING (customer_id)
