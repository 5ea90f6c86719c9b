SELECT row_number() OVER (ORDER BY customer_id) AS row_position,
    * EXCLUDE (address, created_at, updated_at)
FROM customers
