WITH distinct_offers AS (
    SELECT customer_id, offer_date, coalesce(lower(action_name), 'unknown') AS action_name,
        bool_or(accepted) AS accepted
    FROM retention_offers
    GROUP BY 1, 2, 3
),
results AS (
    SELECT action_name,
        count(*) AS offers,
        count(*) FILTER (accepted) AS accepted_offers,
        count(*) FILTER (churn_date BETWEEN offer_date AND offer_date + 90) AS churned_offers,
        accepted_offers / offers AS acceptance_rate,
        churned_offers / offers AS churn_rate
    FROM distinct_offers JOIN ${customer_outcomes} USING (customer_id)
    WHERE offer_date <= '2024-04-01' AND (churn_date < offer_date) IS NOT TRUE
    GROUP BY action_name
)
SELECT *,
    1 - churn_rate / (SELECT nullif(churn_rate, 0) FROM results WHERE action_name = 'none')
        AS churn_prevented
FROM results
