"""Data-quality checks. Each `check_` function returns violations; an empty result means valid."""
