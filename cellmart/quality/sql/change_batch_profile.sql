SELECT CAST(received_at AS DATE) AS batch_date,
    count(*) AS extracted_rows,
    count(DISTINCT customer_id) AS customers,
    count(*) - count(email) AS null_emails,
    count(*) FILTER ((customer_status IN ('active', 'churned', 'suspended')) IS NOT TRUE)
        AS unexpected_statuses,
    count(*) FILTER (updated_at < date_trunc('day', received_at) - INTERVAL 1 DAY) AS late_rows
FROM customer_changes
GROUP BY batch_date
