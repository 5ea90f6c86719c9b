WITH source_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
),
landed_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM landed_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
),
differences AS (
    SELECT customer_id, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS names
    FROM source_cells JOIN landed_cells USING (customer_id, column_name)
    WHERE source_cells.cell IS DISTINCT FROM landed_cells.cell
    GROUP BY customer_id
),
landed AS (
    SELECT customer_id, count(*) AS copies FROM landed_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN customers.customer_id IS NULL THEN 'deleted'
        WHEN names IS NOT NULL THEN 'changed'
        WHEN copies > 1 THEN 'repeated'
    END AS finding,
    coalesce(copies, 0) AS landed_rows,
    names AS changed_columns
FROM customers FULL JOIN landed USING (customer_id) LEFT JOIN differences USING (customer_id)
WHERE finding IS NOT NULL
