"""Explaining, evaluating and tuning the business rules."""
