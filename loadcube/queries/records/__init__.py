"""Queries about dimension records: subsets, names, attributes and composite ids."""
