WITH anchors AS (
    SELECT customer_id, coalesce(churn_date, DATE '2024-07-01') AS anchor_date
    FROM ${customer_outcomes}
)
SELECT DISTINCT ON (a.customer_id) a.customer_id, anchor_date, ticket_id,
    created_date AS ticket_date, issue_type,
    CAST(anchor_date - created_date AS INTEGER) AS days_before
FROM anchors AS a
LEFT JOIN support_tickets AS t ON t.customer_id = a.customer_id AND created_date <= anchor_date
ORDER BY created_date DESC, ticket_id DESC
