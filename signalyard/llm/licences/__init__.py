"""Detect licence notices with a paragraph classifier that runs in Spark SQL."""
