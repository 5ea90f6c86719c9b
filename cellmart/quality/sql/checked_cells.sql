-- Every value of the landing tables and the tickets, as text.
SELECT 'landed_plans' AS table_name, *
FROM (SELECT plan_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM landed_plans)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'landed_customers' AS table_name, *
FROM (SELECT customer_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM landed_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'landed_subscriptions' AS table_name, *
FROM (SELECT subscription_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM landed_subscriptions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'landed_usage' AS table_name, *
FROM (SELECT usage_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM landed_usage)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'landed_bills' AS table_name, *
FROM (SELECT billing_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM landed_bills)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'support_tickets' AS table_name, *
FROM (SELECT ticket_id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM support_tickets)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
