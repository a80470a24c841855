"""Batch screening: the direct path, publishing, backfills and the full deployment."""
