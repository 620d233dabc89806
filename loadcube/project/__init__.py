"""Tables, datasets and calendars of the load project used by the predefined queries."""
