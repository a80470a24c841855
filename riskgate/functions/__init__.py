"""Column expressions for business rules, UTC time, null-safe arithmetic and JSON parsing."""
