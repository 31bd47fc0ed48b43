"""Warehouse maintenance: extracts, ingestion, referential integrity checks and ad-hoc aggregations."""
