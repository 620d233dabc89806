"""Hourly load, energy yield and benchmark analyses."""
