"""Jobs that build, reload and correct the marts and their upstream tables."""
