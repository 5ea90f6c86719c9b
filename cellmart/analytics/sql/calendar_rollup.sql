WITH dated (metric, day, amount) AS (
    SELECT 'billed', billing_date, greatest(amount_due, 0) FROM billing_events
    UNION ALL
    SELECT 'data_gb', usage_date, greatest(data_used_gb, 0) FROM service_usage
),
spread AS (
    SELECT *,
        unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([
            strftime(day, '%Y-%m'),
            strftime(day, '%Y-Q') || quarter(day),
            strftime(day, '%Y'),
            'all'
        ]) AS period
    FROM dated
)
SELECT metric, period, grain,
    count(*) AS row_count,
    CAST(sum(amount) AS DECIMAL(20, 3)) AS total,
    sum(if(isodow(day) >= 6, amount, 0)) / nullif(sum(amount), 0) AS weekend_share
FROM spread
GROUP BY ALL
