"""Collection plans: which loads run, for which workspaces, and how their record counts are reconciled."""
