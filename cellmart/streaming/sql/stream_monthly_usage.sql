SELECT customer_id, CAST(date_trunc('month', usage_date) AS DATE) AS month_start,
    count(*) AS usage_rows,
    CAST(sum(greatest(data_used_gb, 0)) AS DECIMAL(20, 3)) AS data_used_gb,
    CAST(sum(greatest(call_minutes_used, 0)) AS BIGINT) AS call_minutes_used,
    CAST(sum(greatest(sms_used, 0)) AS BIGINT) AS sms_used,
    CAST(sum(greatest(overage_charges, 0)) AS DECIMAL(20, 2)) AS overage_charges
FROM (SELECT DISTINCT * EXCLUDE (_loaded_at, _source) FROM landed_usage)
WHERE COLUMNS(['usage_id', 'customer_id', 'usage_date']) IS NOT NULL
GROUP BY ALL
