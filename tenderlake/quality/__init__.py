"""Declarative data quality checks for staging, and audits of the source and landing tables."""
