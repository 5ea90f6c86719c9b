"""Point-in-time churn features: one row per customer, using no data after the cutoff date."""
