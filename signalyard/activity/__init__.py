"""User activity from the audit feed."""
