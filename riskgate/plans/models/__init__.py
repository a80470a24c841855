"""Batch scoring, and model training, evaluation and explainability."""
