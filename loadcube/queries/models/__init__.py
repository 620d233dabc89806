"""Sampling and machine learning queries."""
