WITH events AS (
    SELECT customer_id, usage_date AS dated, usage_id, data_used_gb FROM service_usage
    UNION ALL BY NAME
    SELECT customer_id, billing_date AS dated, billing_id, amount_due FROM billing_events
)
SELECT CAST(date_trunc('month', dated) AS DATE) AS month_start,
    valid_from IS NOT NULL AS in_history,
    coalesce(current_plan_name, 'unknown') AS plan_name,
    coalesce(versions.customer_status, 'unknown') AS customer_status,
    count(DISTINCT events.customer_id) AS customers,
    count(usage_id) AS usage_rows,
    CAST(sum(greatest(data_used_gb, 0)) AS DECIMAL(20, 3)) AS data_used_gb,
    count(billing_id) AS bills,
    CAST(sum(greatest(amount_due, 0)) AS DECIMAL(20, 2)) AS billed
FROM events
LEFT JOIN ${customer_snapshot} AS versions
    ON versions.customer_id = events.customer_id
    AND valid_from <= dated AND coalesce(valid_to, 'infinity') > dated
GROUP BY 1, 2, 3, 4
