-- Each plan with its tier and its fee's place among the distinct fees.
SELECT *,
    if(monthly_fee < 15, 'Basic', if(monthly_fee < 35, 'Standard', 'Premium')) AS plan_tier,
    (SELECT count(DISTINCT o.monthly_fee) FROM service_plans AS o
        WHERE o.monthly_fee <= p.monthly_fee) AS fee_place
FROM service_plans AS p
