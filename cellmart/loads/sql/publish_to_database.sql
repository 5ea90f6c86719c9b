SELECT * EXCLUDE (created_at) FROM billing_events
