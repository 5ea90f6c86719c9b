-- Each customer with whether and when they left, and their age group on the run date.
SELECT c.*,
    (lower(customer_status) = 'churned') IS TRUE AS is_churned,
    (
        SELECT max(end_date) FROM customer_subscriptions AS s
        WHERE s.customer_id = c.customer_id
            AND lower(subscription_status) = 'cancelled' AND lower(customer_status) = 'churned'
    ) AS churn_date,
    CASE
        WHEN date_of_birth BETWEEN '1998-07-02' AND '2006-07-01' THEN '18-25'
        WHEN date_of_birth BETWEEN '1988-07-02' AND '1998-07-01' THEN '26-35'
        WHEN date_of_birth BETWEEN '1973-07-02' AND '1988-07-01' THEN '36-50'
        ELSE '50+'
    END AS age_group
FROM customers AS c
