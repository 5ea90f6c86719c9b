SELECT customer_id,
    CASE
        WHEN date_of_birth BETWEEN '1998-04-01' AND '2006-03-31' THEN '18-25'
        WHEN date_of_birth BETWEEN '1988-04-01' AND '1998-03-31' THEN '26-35'
        WHEN date_of_birth BETWEEN '1973-04-01' AND '1988-03-31' THEN '36-50'
        ELSE '50+'
    END AS age_group,
    trim(city, ' ') AS city,
    CASE plan_tier
        WHEN 'Premium' THEN 'High Value'
        WHEN 'Standard' THEN 'Medium Value'
        ELSE 'Low Value'
    END AS customer_segment,
    tenure.* EXCLUDE (customer_id),
    means.* EXCLUDE (customer_id, month_start),
    overage.* EXCLUDE (customer_id),
    payments.* EXCLUDE (customer_id),
    support.* EXCLUDE (customer_id),
    changes.* EXCLUDE (customer_id),
    spending.* EXCLUDE (customer_id),
    (churn_date <= '2024-06-30') IS TRUE AS churn_label
FROM ${customer_outcomes}
JOIN ${tenure_features} AS tenure USING (customer_id)
LEFT JOIN (FROM ${trailing_usage_means} WHERE month_start = '2024-03-01') AS means
    USING (customer_id)
JOIN ${overage_features} AS overage USING (customer_id)
JOIN ${payment_features} AS payments USING (customer_id)
JOIN ${ticket_features} AS support USING (customer_id)
JOIN ${plan_change_features} AS changes USING (customer_id)
JOIN ${spend_trend} AS spending USING (customer_id)
WHERE churn_date IS NULL OR churn_date > '2024-03-31'
