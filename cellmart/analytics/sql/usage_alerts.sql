WITH running AS (
    SELECT *, sum(gb) OVER (PARTITION BY subscription_id, month_start ORDER BY usage_date) AS so_far
    FROM ${rated_usage}
    WHERE data_limit_gb > 0
)
SELECT subscription_id, month_start, holder_id AS customer_id,
    min(usage_date) AS alert_date,
    CAST(min(so_far) AS DECIMAL(20, 3)) AS used_gb,
    data_limit_gb
FROM running
WHERE so_far >= 0.8 * data_limit_gb
GROUP BY ALL
