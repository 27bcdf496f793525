"""Operational reports on warehouse size, data quality and source reconciliation."""
