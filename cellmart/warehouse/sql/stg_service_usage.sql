SELECT * EXCLUDE (_source) REPLACE (
    CAST(greatest(data_used_gb, 0) AS DECIMAL(8, 3)) AS data_used_gb,
    greatest(call_minutes_used, 0) AS call_minutes_used,
    greatest(sms_used, 0) AS sms_used,
    CAST(greatest(overage_charges, 0) AS DECIMAL(10, 2)) AS overage_charges
)
FROM landed_usage
WHERE COLUMNS(['usage_id', 'customer_id', 'usage_date']) IS NOT NULL
