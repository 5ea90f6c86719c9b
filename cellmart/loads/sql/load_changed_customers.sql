WITH changed AS (
    SELECT *, regexp_replace(gender, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS bare
    FROM customers
    WHERE updated_at >= TIMESTAMP '2024-06-30'
)
SELECT customer_id, first_name, last_name, email, phone_number, date_of_birth,
    upper(bare[1]) || lower(bare[2:]) AS gender,
    city, country, registration_date,
    if(customer_status IN ('churned', 'suspended'), customer_status, 'active') AS customer_status,
    TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source, email IS NOT NULL AS _is_valid
FROM changed
UNION ALL
SELECT * FROM landed_customers ANTI JOIN changed USING (customer_id)
