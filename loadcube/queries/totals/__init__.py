"""Aggregations and statistics."""
