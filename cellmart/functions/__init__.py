"""Reusable column expressions that centralize the business logic shared by jobs."""
