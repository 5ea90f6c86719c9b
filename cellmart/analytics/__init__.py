"""Reports on revenue, payments, usage, subscriptions, support and churn."""
