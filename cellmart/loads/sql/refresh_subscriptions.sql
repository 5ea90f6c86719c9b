WITH offered AS (SELECT * EXCLUDE (created_at) FROM customer_subscriptions),
stale AS (SELECT * EXCLUDE (_loaded_at, _source) FROM landed_subscriptions EXCEPT FROM offered),
batch AS (
    FROM offered SEMI JOIN stale USING (subscription_id)
    UNION ALL
    FROM offered ANTI JOIN landed_subscriptions USING (subscription_id)
)
SELECT *, TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source FROM batch
UNION ALL
SELECT * FROM landed_subscriptions ANTI JOIN batch USING (subscription_id)
