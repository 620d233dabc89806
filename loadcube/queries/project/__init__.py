"""Queries on the project, its datasets and derived datasets."""
