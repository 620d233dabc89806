"""Extraction, conversion, upserts and materialization of stored datasets."""
