"""Data loads: landing zone ingestion, operational table updates and exports to other systems."""
