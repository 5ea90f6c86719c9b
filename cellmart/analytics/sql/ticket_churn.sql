WITH counted AS (
    SELECT is_churned, (
        SELECT count(*) FROM support_tickets AS t
        WHERE t.customer_id = c.customer_id
            AND coalesce(churn_date, DATE '2024-07-01') - created_date BETWEEN 0 AND 29
    ) AS tickets
    FROM ${customer_outcomes} AS c
)
SELECT ['0', '1', '2', '3+'][least(tickets, 3) + 1] AS ticket_band,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate
FROM counted
GROUP BY ticket_band
