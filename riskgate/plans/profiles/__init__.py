"""Building, loading and versioning user behaviour profiles."""
