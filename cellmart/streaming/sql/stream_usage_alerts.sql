-- With all usage in one batch, an alert has seen its whole month.
SELECT subscription_id, month_start, holder_id AS customer_id, data_limit_gb,
    CAST(sum(gb) AS DECIMAL(20, 3)) AS used_gb
FROM ${rated_usage}
WHERE data_limit_gb > 0
GROUP BY ALL
HAVING sum(gb) >= 0.8 * data_limit_gb
