"""Workspace configuration, permissions, version control state and related security alerts."""
