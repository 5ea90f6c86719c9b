"""Models built on the features: churn risk, retention actions, segmentation and plan value."""
