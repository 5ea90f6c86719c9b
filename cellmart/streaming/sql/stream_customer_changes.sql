WITH newest AS (
    SELECT DISTINCT ON (customer_id) *,
        regexp_replace(gender, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS bare
    FROM customer_changes
    ORDER BY updated_at DESC, received_at DESC
)
SELECT * EXCLUDE (received_at, bare) REPLACE (
        upper(bare[1]) || lower(bare[2:]) AS gender,
        if(customer_status IN ('churned', 'suspended'), customer_status, 'active')
            AS customer_status
    ),
    email IS NOT NULL AS _is_valid
FROM newest
