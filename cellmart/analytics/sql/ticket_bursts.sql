WITH days AS (SELECT DISTINCT customer_id, created_date AS ticket_date FROM support_tickets)
SELECT customer_id, ticket_date,
    count(*) FILTER (created_date = ticket_date) AS tickets_that_day,
    count(*) AS tickets_30d
FROM days JOIN support_tickets USING (customer_id)
WHERE created_date BETWEEN ticket_date - 29 AND ticket_date
GROUP BY ALL
HAVING count(*) >= 2
