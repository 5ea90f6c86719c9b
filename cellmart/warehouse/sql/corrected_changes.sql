-- One cleaned state per customer and time of change: the one received last.
SELECT DISTINCT ON (customer_id, updated_at)
    customer_id,
    updated_at AS valid_from,
    lower(customer_status) AS customer_status,
    trim(city, ' ') AS city,
    lower(trim(email, ' ')) AS email
FROM customer_changes
ORDER BY received_at DESC
