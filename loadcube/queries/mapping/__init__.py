"""Dimension mapping and unit conversion queries."""
