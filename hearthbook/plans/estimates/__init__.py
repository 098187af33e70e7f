"""Approximate and model-based queries, which have no exact SQL equivalent."""
