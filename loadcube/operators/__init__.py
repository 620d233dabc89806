"""Project-agnostic DataFrame transformations, parameterised by column name.

Unless documented otherwise, rows are not deduplicated, and sums ignore nulls and return null when
there are no non-null values.
"""
