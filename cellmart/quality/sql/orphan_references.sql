WITH cells AS (SELECT * FROM ${checked_cells}),
parents (column_name, parent) AS (
    VALUES
        ('customer_id', 'landed_customers'),
        ('subscription_id', 'landed_subscriptions'),
        ('plan_id', 'landed_plans')
)
SELECT table_name, column_name, cell AS missing_value, count(*) AS row_count
FROM cells AS child JOIN parents USING (column_name)
WHERE cell IS NOT NULL AND NOT EXISTS (
    SELECT * FROM cells AS p
    WHERE p.table_name = parent AND p.column_name = child.column_name AND p.cell = child.cell
)
GROUP BY ALL
