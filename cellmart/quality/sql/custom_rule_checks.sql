SELECT billing_id, 'non_negative' AS rule_name, 'amount_due' AS column_name,
    CAST(amount_due AS VARCHAR) AS bad_value
FROM landed_bills WHERE amount_due < 0
UNION ALL
SELECT billing_id, 'non_negative', 'amount_paid', CAST(amount_paid AS VARCHAR)
FROM landed_bills WHERE amount_paid < 0
UNION ALL
SELECT billing_id, 'date_in_range', 'billing_date', CAST(billing_date AS VARCHAR)
FROM landed_bills WHERE year(billing_date) <> 2024
UNION ALL
SELECT billing_id, 'not_before', 'payment_date', CAST(payment_date AS VARCHAR)
FROM landed_bills WHERE payment_date < billing_date
UNION ALL
SELECT billing_id, 'not_before', 'billing_period_end', CAST(billing_period_end AS VARCHAR)
FROM landed_bills WHERE billing_period_end < billing_period_start
