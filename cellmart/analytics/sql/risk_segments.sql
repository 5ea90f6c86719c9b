WITH tickets AS (FROM support_tickets WHERE created_date <= '2024-07-01')
SELECT customer_id,
    customer_id IN (
        SELECT customer_id FROM service_usage
        WHERE overage_charges > 0 AND usage_date <= '2024-07-01'
    ) AS frustrated_heavy_user,
    customer_id IN (
        SELECT customer_id FROM ${plan_changes}
        WHERE direction = 'downgrade' AND change_date BETWEEN '2024-04-03' AND '2024-07-01'
    ) AS recent_downgrader,
    customer_id IN (
        SELECT customer_id FROM tickets
        GROUP BY customer_id HAVING count(*) >= 2 AND avg(satisfaction_score) <= 2.5
    ) AS vocal_dissatisfied,
    customer_id NOT IN (SELECT customer_id FROM tickets) AND customer_id IN (
        SELECT customer_id FROM ${rated_usage} WHERE usage_date <= '2024-07-01'
        GROUP BY customer_id HAVING sum(utilization - 40) < 0
    ) AS silent_dissatisfied
FROM customers
