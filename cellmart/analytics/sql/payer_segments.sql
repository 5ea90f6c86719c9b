SELECT customer_id,
    count(*) AS bills,
    count(*) FILTER (is_late OR is_overdue) AS problem_bills,
    problem_bills / bills AS problem_share,
    CASE
        WHEN problem_share = 0 THEN 'Reliable'
        WHEN problem_share < 0.5 THEN 'Occasional late'
        ELSE 'Chronic late'
    END AS payer_segment
FROM ${judged_bills}
GROUP BY customer_id
