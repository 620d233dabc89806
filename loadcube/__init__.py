"""Harmonize, validate and query dimensional energy time series on Apache Spark."""

__version__ = "0.1.0"
