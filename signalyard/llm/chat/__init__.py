"""Render conversations as training text, with round-trip validation."""
