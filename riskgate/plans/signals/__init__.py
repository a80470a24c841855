"""Fraud signals derived from a user's sequence of transactions."""
