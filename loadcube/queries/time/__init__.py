"""Queries about time zones, calendars and time resolutions."""
