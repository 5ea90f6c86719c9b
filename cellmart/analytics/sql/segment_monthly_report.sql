WITH facts AS (
    FROM ${fact_service_usage}
    UNION ALL BY NAME
    FROM ${fact_billing_events}
)
SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month_number, customer_segment,
    count(DISTINCT customer_key) AS customers,
    count(usage_key) AS usage_rows,
    CAST(coalesce(sum(data_used_gb), 0) AS DECIMAL(20, 3)) AS data_used_gb,
    count(billing_key) AS bills,
    CAST(coalesce(sum(amount_due), 0) AS DECIMAL(20, 2)) AS billed,
    CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(20, 2)) AS outstanding
FROM facts JOIN ${dim_customer} USING (customer_key)
GROUP BY ALL
