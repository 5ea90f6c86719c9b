SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month, month_start,
    count(*) AS at_risk,
    count(*) FILTER (churn_date <= last_day(month_start)) AS churned,
    churned / at_risk AS churn_rate
FROM (SELECT *, unnest(${report_months}) AS month_start FROM ${customer_outcomes})
WHERE registration_date < month_start AND (churn_date < month_start) IS NOT TRUE
GROUP BY cohort_month, month_start
