WITH batch AS (
    SELECT * EXCLUDE (created_at), TIMESTAMP '2024-07-01' AS _loaded_at, 'source_db' AS _source
    FROM billing_events
    WHERE created_at >= TIMESTAMP '2024-06-30'
        OR billing_id IN (
            SELECT billing_id FROM landed_bills
            WHERE lower(payment_status) = 'pending' AND billing_date >= DATE '2024-05-02'
        )
)
SELECT * FROM batch
UNION ALL
SELECT * FROM landed_bills ANTI JOIN batch USING (billing_id)
