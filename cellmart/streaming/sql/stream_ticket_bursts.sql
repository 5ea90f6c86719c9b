WITH windows AS (
    SELECT customer_id, ticket_id, created_date - CAST(unnest(range(30)) AS INTEGER) AS window_start
    FROM support_tickets
)
SELECT customer_id, window_start, window_start + 29 AS window_end,
    count(DISTINCT ticket_id) AS tickets
FROM windows
GROUP BY ALL
HAVING tickets >= 2
