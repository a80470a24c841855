"""Ingestion of raw deliveries into typed tables, and data quality checks."""
