"""Multi-step pipelines intended to be run by a scheduler."""
