SELECT customer_id, customer_status, city, current_plan_name
FROM ${customer_history_backfill}
WHERE valid_from <= '2024-03-31' AND coalesce(valid_to, 'infinity') > '2024-03-31'
