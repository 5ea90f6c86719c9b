SELECT c.customer_id,
    count(ticket_id) AS tickets,
    count(*) FILTER (created_date >= '2024-03-02') AS tickets_30d,
    CAST(DATE '2024-03-31' - max(created_date) AS INTEGER) AS days_since_last_ticket,
    count(*) FILTER (lower(issue_type) = 'billing') AS billing_tickets,
    count(*) FILTER (lower(issue_type) = 'technical') AS technical_tickets,
    count(*) FILTER (lower(issue_type) = 'plan_change') AS plan_change_tickets,
    tickets - billing_tickets - technical_tickets - plan_change_tickets AS other_tickets,
    avg(satisfaction_score) FILTER (resolved_date <= '2024-03-31') AS mean_satisfaction
FROM customers AS c
LEFT JOIN support_tickets AS t ON t.customer_id = c.customer_id AND created_date <= '2024-03-31'
WHERE registration_date <= '2024-03-31'
GROUP BY c.customer_id
