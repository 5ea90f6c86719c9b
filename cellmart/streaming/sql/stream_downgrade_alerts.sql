SELECT subscription_id, customer_id, change_date, old_plan_id, new_plan_id, -fee_change AS fee_drop
FROM ${plan_changes}
WHERE direction = 'downgrade'
