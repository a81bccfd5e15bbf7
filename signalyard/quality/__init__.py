"""Data quality checks that report and quarantine invalid input without failing the load."""
