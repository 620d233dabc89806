"""Queries that filter fact tables."""
