WITH counts (rule_name, failures) AS (
    SELECT 'unique_customer_id', count(customer_id)
    FROM (SELECT customer_id FROM landed_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'non_negative_amount_due', count(*) FROM landed_bills WHERE amount_due < 0
    UNION ALL
    SELECT 'usage_references_filled', count(*) FROM landed_usage
    WHERE customer_id IS NULL OR subscription_id IS NULL
)
SELECT *, failures = 0 AS passed FROM counts
