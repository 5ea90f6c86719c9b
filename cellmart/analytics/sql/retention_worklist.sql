WITH warnings (customer_id, action_name, day) AS (
    SELECT customer_id, 'upgrade_offer', alert_date FROM ${usage_alerts}
    WHERE month_start = '2024-06-01'
    UNION ALL
    SELECT customer_id, 'retention_offer', change_date FROM ${plan_changes}
    WHERE direction = 'downgrade' AND change_date BETWEEN '2024-04-03' AND '2024-07-01'
    UNION ALL
    SELECT customer_id, 'outreach_call', ticket_date FROM ${ticket_bursts}
    WHERE ticket_date BETWEEN '2024-06-02' AND '2024-07-01'
    UNION ALL
    SELECT customer_id, 'payment_reminder', NULL FROM ${payer_segments}
    WHERE payer_segment = 'Chronic late'
)
SELECT customer_id, action_name, count(*) AS signals, max(day) AS last_signal_date
FROM warnings JOIN ${customer_outcomes} USING (customer_id)
WHERE NOT is_churned
GROUP BY ALL
