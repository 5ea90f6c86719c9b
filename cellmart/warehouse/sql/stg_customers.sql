SELECT customer_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    phone_number,
    date_of_birth,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(gender, ' ')], ' ')
        AS gender,
    trim(city, ' ') AS city,
    trim(country, ' ') AS country,
    registration_date,
    lower(customer_status) AS customer_status,
    CASE
        WHEN date_of_birth BETWEEN '1998-07-02' AND '2006-07-01' THEN '18-25'
        WHEN date_of_birth BETWEEN '1988-07-02' AND '1998-07-01' THEN '26-35'
        WHEN date_of_birth BETWEEN '1973-07-02' AND '1988-07-01' THEN '36-50'
        ELSE '50+'
    END AS age_group,
    _loaded_at,
    _is_valid
FROM landed_customers
WHERE customer_id IS NOT NULL
