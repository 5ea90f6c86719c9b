WITH openings AS (
    SELECT * FROM ${corrected_changes}
    QUALIFY [customer_status] IS DISTINCT FROM
        lag([customer_status]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT o.customer_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY o.customer_id ORDER BY valid_from) AS valid_to,
    o.customer_status,
    if(c.customer_id IS NULL, o.email, lower(trim(c.email, ' '))) AS email,
    if(c.customer_id IS NULL, o.city, trim(c.city, ' ')) AS city
FROM openings AS o LEFT JOIN customers AS c ON c.customer_id = o.customer_id
