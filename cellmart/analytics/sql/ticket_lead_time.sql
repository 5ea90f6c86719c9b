SELECT count(*) AS churners,
    count(days_before) AS churners_with_ticket,
    avg(days_before) AS mean_lead_days,
    max(days_before) AS max_lead_days
FROM ${last_ticket_as_of} JOIN ${customer_outcomes} USING (customer_id)
WHERE churn_date IS NOT NULL
