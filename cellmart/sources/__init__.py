"""Data sources and sinks: schema definitions, files, stored tables and databases."""
