WITH signals AS (
    SELECT unnest([
        'utilization_3m', 'overage_total', 'overage_week_share', 'tickets_30d', 'plan_change_steps',
        'mean_days_to_payment', 'overdue_bills', 'mean_satisfaction', 'monthly_fee',
        'months_since_registration'
    ]) AS feature
),
cells AS (
    UNPIVOT (
        SELECT churn_label, round(TRY_CAST(COLUMNS(* EXCLUDE (churn_label)) AS DECIMAL(30, 10)), 6)
        FROM ${churn_features}
    ) ON COLUMNS(* EXCLUDE (churn_label)) INTO NAME feature VALUE amount
),
-- The rank-sum formula, with tied values sharing the mean of their ranks.
ranked AS (
    SELECT *, (rank() OVER by_amount + count(*) OVER by_amount) / 2 AS mid_rank
    FROM cells
    WINDOW by_amount AS (PARTITION BY feature ORDER BY amount)
),
summed AS (
    SELECT feature, count(amount) AS customers, count(*) FILTER (churn_label) AS churners,
        sum(mid_rank) FILTER (churn_label) - churners * (churners + 1) / 2 AS wins,
        nullif(churners * (count(amount) - churners), 0) AS pairs
    FROM signals LEFT JOIN ranked USING (feature)
    GROUP BY feature
)
SELECT feature, customers, churners, wins / pairs AS auc,
    CAST(row_number() OVER (ORDER BY abs(2 * wins - pairs) / pairs DESC, feature) AS INTEGER)
        AS place
FROM summed
