WITH openings AS (
    SELECT *, [customer_status, city, email] AS tracked
    FROM ${corrected_changes}
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    customer_status, city, email
FROM openings
