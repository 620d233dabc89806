"""Readers and writers for tables, metadata files and datasets."""
