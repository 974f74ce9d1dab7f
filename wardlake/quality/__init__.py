"""Profiling, data quality checks and warehouse constraint validation for ingested data."""
