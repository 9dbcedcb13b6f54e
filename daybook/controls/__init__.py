"""Data quality checks and reconciliations for the sources, the marts and the load log."""
