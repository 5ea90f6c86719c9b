SELECT coalesce(lower(t.issue_type), 'unknown') AS issue_type, is_churned,
    count(*) AS tickets,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (lower(status) = 'escalated') AS escalated,
    avg(resolved_date - created_date) AS mean_days_to_resolve,
    avg(satisfaction_score) AS mean_satisfaction
FROM support_tickets AS t JOIN ${customer_outcomes} USING (customer_id)
GROUP BY ALL
