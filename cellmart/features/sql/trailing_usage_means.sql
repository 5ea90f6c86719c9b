-- Each usage row counts towards the windows that end with its month and with the next five.
WITH aged AS (SELECT *, unnest(range(6)) AS age FROM ${rated_usage})
SELECT customer_id, CAST(aged.month_start + to_months(age) AS DATE) AS month_start,
    avg(gb) FILTER (age < 1) AS gb_1m,
    avg(gb) FILTER (age < 3) AS gb_3m,
    avg(gb) FILTER (age < 6) AS gb_6m,
    avg(minutes) FILTER (age < 1) AS minutes_1m,
    avg(minutes) FILTER (age < 3) AS minutes_3m,
    avg(minutes) FILTER (age < 6) AS minutes_6m,
    avg(sms) FILTER (age < 1) AS sms_1m,
    avg(sms) FILTER (age < 3) AS sms_3m,
    avg(sms) FILTER (age < 6) AS sms_6m,
    avg(utilization) FILTER (age < 1) AS utilization_1m,
    avg(utilization) FILTER (age < 3) AS utilization_3m,
    avg(utilization) FILTER (age < 6) AS utilization_6m
FROM aged
GROUP BY ALL
