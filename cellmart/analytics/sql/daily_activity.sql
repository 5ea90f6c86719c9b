WITH days AS (
    SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
),
facts AS (
    FROM ${fact_service_usage}
    UNION ALL BY NAME
    FROM ${fact_billing_events}
)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
    day AS full_date,
    printf('%-9s', dayname(day)) AS day_of_week,
    CAST(dayofmonth(day) AS INTEGER) AS day_number,
    CAST(month(day) AS INTEGER) AS month_number,
    printf('%-9s', monthname(day)) AS month_name,
    printf('Q%d', quarter(day)) AS quarter,
    CAST(year(day) AS INTEGER) AS year,
    isodow(day) >= 6 AS is_weekend,
    false AS is_holiday,
    count(usage_key) AS usage_rows,
    CAST(coalesce(sum(data_used_gb), 0) AS DECIMAL(20, 3)) AS data_used_gb,
    count(billing_key) AS bills,
    CAST(coalesce(sum(amount_due), 0) AS DECIMAL(20, 2)) AS billed
FROM days LEFT JOIN facts ON strptime(CAST(facts.date_key AS VARCHAR), '%Y%m%d') = day
GROUP BY day
