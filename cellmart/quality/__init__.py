"""Data quality: pre-build validation, post-build tests and diagnostic reports.

The jobs read landing tables from the store at ``store_dir`` if they have been loaded there, and
fall back to ``data_dir`` otherwise.
"""
