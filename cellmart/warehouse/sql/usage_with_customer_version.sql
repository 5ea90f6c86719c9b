SELECT usage_id, u.customer_id, usage_date, valid_from AS version_from, customer_status, city
FROM service_usage AS u
ASOF LEFT JOIN ${corrected_changes} AS c
    ON c.customer_id = u.customer_id AND CAST(usage_date AS TIMESTAMP) >= valid_from
